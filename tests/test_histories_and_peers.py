"""Version histories and peer comparison on small rows, and the latter against plain Python on the tables."""

import datetime
import statistics

from tambo.plans import landing


def test_a_version_lasts_over_failed_runs_and_a_returning_checksum_is_new(spark):
    runs = [("r1", "ok", "x"), ("r2", "error", None), ("r3", "ok", "x"), ("r4", "ok", "y"), ("r5", "ok", "x")]
    at = datetime.datetime(2025, 1, 1)
    rows = [("f", r, e, at, c, 200, 1, "a", "m") for r, e, c in runs + runs[:1]]
    log = spark.createDataFrame(rows, "nombre_recurso string, snapshot_id string, estado string, fecha_descarga timestamp, "
                                "checksum_sha256 string, codigo_http int, tamanio_bytes long, archivo_bronze string, "
                                "mensaje string")
    got = sorted(tuple(r)[1:] for r in landing.version_history(log).collect())
    assert got == [(1, "x", "r1", "r3", 2, False), (2, "y", "r4", "r4", 1, False), (3, "x", "r5", "r5", 1, True)]
