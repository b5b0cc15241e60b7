"""Snapshots, manifests and streams: immutability, restarts and arrival-order independence."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tambo.plans import landing
from tambo.sources.io import new_run_id
from tambo.streaming import landing as streams


def test_snapshot_refuses_an_existing_run(spark, tiny):
    sid = new_run_id()
    first = landing.land_snapshot(spark, tiny, sid)
    lines = spark.read.parquet(f"{tiny}/ledger_lines.parquet")
    assert first.count() == lines.count()
    assert sorted(first.select("archivo", "linea", "texto").collect()) == sorted(lines.collect())
    with pytest.raises(Exception):
        landing.land_snapshot(spark, tiny, sid)
    assert landing.land_snapshot(spark, tiny, sid + "b").count() == lines.count()


def test_manifest_covers_every_catalog_file(spark, tiny):
    log = spark.read.parquet(f"{tiny}/snapshot_files.parquet")
    sid = log.agg(F.min("snapshot_id")).first()[0]
    m = landing.file_manifest(spark, tiny, sid)
    assert m.count() == spark.read.parquet(f"{tiny}/resource_catalog.parquet").count()
    assert m.where((F.col("estado") == "error") & F.col("checksum_sha256").isNotNull()).count() == 0


def test_snapshot_diff_is_symmetric(spark, tiny):
    log = spark.read.parquet(f"{tiny}/snapshot_files.parquet")
    ids = sorted(r[0] for r in log.select("snapshot_id").distinct().collect())
    a, b = ids[0], ids[-1]
    ab = {r.nombre_recurso: (r.status, r.old_checksum, r.new_checksum) for r in landing.snapshot_diff(spark, tiny, a, b).collect()}
    ba = {r.nombre_recurso: (r.status, r.old_checksum, r.new_checksum) for r in landing.snapshot_diff(spark, tiny, b, a).collect()}
    swap = {"added": "removed", "removed": "added"}
    assert ab.keys() == ba.keys()
    for k, (s, o, n) in ab.items():
        assert ba[k] == (swap.get(s, s), n, o)


def _split_copy(src, n_parts, reverse):
    """A folder holding the table split into several files, in a chosen order of names."""
    d = tempfile.mkdtemp(prefix="tambo-stream-")
    t = pq.read_table(src)
    step = max(1, (t.num_rows + n_parts - 1) // n_parts)
    chunks = [t.slice(i, step) for i in range(0, t.num_rows, step)]
    if reverse:
        chunks = chunks[::-1]
    return d, chunks


def test_landing_stream_ignores_order_and_restarts(spark, tiny):
    src = f"{tiny}/snapshot_files.parquet"
    batch = {r.nombre_recurso: tuple(r) for r in streams.landing_status(spark.read.parquet(src)).collect()}
    for reverse in (False, True):
        d, chunks = _split_copy(src, 4, reverse)
        table_dir = os.path.join(d, "tables")
        os.makedirs(table_dir)
        # Files arrive one by one; the job runs after each arrival, resuming from its checkpoint.
        sub = os.path.join(table_dir, "snapshot_files.parquet")
        os.makedirs(sub)
        for i, c in enumerate(chunks):
            pq.write_table(c, os.path.join(sub, f"part-{i:03d}.parquet"))
            got = streams.landing_log_stream(spark, table_dir)
        final = {r.nombre_recurso: tuple(r) for r in got.collect()}
        assert final == batch


def test_ledger_stream_equals_batch_parse_and_never_repeats(spark, tiny):
    src = f"{tiny}/ledger_lines.parquet"
    lines = spark.read.parquet(src)
    from tambo.sources.ledger_files import parse_lines
    batch = sorted(parse_lines(lines).collect(), key=repr)
    d = tempfile.mkdtemp(prefix="tambo-ledger-stream-")
    sub = os.path.join(d, "ledger_lines.parquet")
    os.makedirs(sub)
    t = pq.read_table(src)
    files = sorted(set(t.column("archivo").to_pylist()), reverse=True)
    for i, f in enumerate(files + files[:1]):
        # Whole files arrive together, newest first; the first file lands a second time at the end.
        part = t.filter(pq.ParquetFile(src).read().column("archivo").to_pandas().eq(f).to_numpy())
        pq.write_table(part, os.path.join(sub, f"part-{i:03d}.parquet"))
        got = streams.ledger_lines_stream(spark, d)
    assert sorted(got.collect(), key=repr) == batch


def test_ledger_lines_in_any_order_with_stops(spark, tiny):
    from tambo.sources.ledger_files import parse_lines
    lines = spark.read.parquet(f"{tiny}/ledger_lines.parquet")
    want = sorted(parse_lines(lines).collect(), key=repr)
    state = tempfile.mkdtemp(prefix="tambo-lines-")
    # Headers are dealt out like any other line, so many come after the lines that need them. Every batch but the
    # last runs twice, as after a stop between its write and its commit.
    part = F.pmod(F.xxhash64("archivo", "linea"), F.lit(3))
    for i in (0, 0, 1, 1, 2):
        streams.parse_arrived(lines.where(part == i), state)
    stored = spark.read.parquet(f"{state}/table")
    assert sorted(stored.dropDuplicates(streams.LEDGER_KEY).collect(), key=repr) == want


def test_ledger_batch_stopped_before_its_table_is_written(spark, tiny, monkeypatch):
    from tambo.sources.ledger_files import parse_lines
    lines = spark.read.parquet(f"{tiny}/ledger_lines.parquet")
    state = tempfile.mkdtemp(prefix="tambo-lines-")
    streams.parse_arrived(lines.where("linea > 1"), state)
    assert spark.read.parquet(f"{state}/table").count() == 0

    def stop(_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(streams, "parse_lines", stop)
        with pytest.raises(RuntimeError):
            streams.parse_arrived(lines.where("linea = 1"), state)
    streams.parse_arrived(lines.where("linea = 1"), state)
    got = spark.read.parquet(f"{state}/table").dropDuplicates(streams.LEDGER_KEY)
    assert sorted(got.collect(), key=repr) == sorted(parse_lines(lines).collect(), key=repr)


def test_one_summary_record_per_run(spark, tiny):
    table = landing.ingest_summary(spark, tiny)
    newest = max(os.listdir(f"{landing.work_root(spark).removeprefix('file:')}/run_summaries"))
    stored = spark.read.json(f"{landing.work_root(spark)}/run_summaries/{newest}")
    rows = {r.snapshot_id: r for r in stored.collect()}
    assert stored.count() == len(rows) == table.select("snapshot_id").distinct().count()
    for r in table.collect():
        own = next(s for s in rows[r.snapshot_id].sources if s.fuente == r.fuente)
        assert (own.total, own.ok, own.failed, len(own.files)) == (r.total, r.ok, r.failed, len(r.files))
        assert rows[r.snapshot_id].total == sum(s.total for s in rows[r.snapshot_id].sources)
