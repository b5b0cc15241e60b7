"""Landing: immutable snapshots of landed files, download manifests, run summaries, diffs, resumes.

The landing log (`snapshot_files`) has one row per file per download run; a
file's checksum is that of its latest successful download in the run. Every
job reduces the log per (run, file) with one aggregate before anything else.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambo.functions.columns import first_year
from tambo.sources.io import materialize, new_run_id, work_root, write_json
from tambo.sources.ledger_files import header_check, parse_lines
from tambo.sources.tables import CATALOG, LANDING_LOG, LEDGER_LINES, read_table

OK = "ok"


def _ts_micros(c: str) -> Column:
    return F.unix_micros(F.col(c).cast("timestamp"))


def latest_ok(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the latest ok row by download time (ties to the greater checksum)."""
    ok = log.where(F.col("estado") == OK)
    best = ok.groupBy(*keys).agg(F.max(F.struct(
        F.col("fecha_descarga").alias("t"), F.col("checksum_sha256").alias("c"), F.col("codigo_http").alias("h"),
        F.col("tamanio_bytes").alias("b"), F.col("archivo_bronze").alias("a"), F.col("mensaje").alias("m"))).alias("_ok"))
    return best


def latest_error(log: DataFrame, keys: list[str]) -> DataFrame:
    """Per key: the latest error row (ties to the smaller message)."""
    err = log.where(F.col("estado") != OK)
    return err.groupBy(*keys).agg(F.min(F.struct(
        (-_ts_micros("fecha_descarga")).alias("t"), F.col("mensaje").alias("m"), F.col("codigo_http").alias("h"),
        F.col("archivo_bronze").alias("a"))).alias("_err"))


def _latest_run(log: DataFrame) -> str:
    return log.agg(F.max("snapshot_id")).first()[0]


# ---- snapshots ---------------------------------------------------------------------------------


def write_snapshot(lines: DataFrame, root: str, source: str, snapshot_id: str) -> str:
    """Store lines untouched under `<root>/<source>/fecha_descarga=<id>/`, split by file year.

    The write refuses an existing folder, so a run id is never overwritten.
    """
    path = f"{root}/{source}/fecha_descarga={snapshot_id}"
    out = lines.select("archivo", "linea", "texto", F.lit(snapshot_id).alias("snapshot_id"),
                       first_year("archivo").alias("anio"))
    out.write.mode("errorifexists").partitionBy("anio").parquet(path)
    return path


def land_snapshot(spark: SparkSession, base_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """Store the landed ledger lines as an immutable copy under a run id; returns the stored copy."""
    sid = snapshot_id or new_run_id()
    path = write_snapshot(read_table(spark, base_dir, LEDGER_LINES), f"{work_root(spark)}/bronze", "ingresos", sid)
    stored = spark.read.parquet(path)
    return stored.select("archivo", "linea", "texto", "snapshot_id", F.col("anio").cast("int").alias("anio"))


# ---- manifests and summaries -------------------------------------------------------------------


def manifest(catalog: DataFrame, log: DataFrame, snapshot_id: str) -> DataFrame:
    run = log.where(F.col("snapshot_id") == snapshot_id)
    ok = latest_ok(run, ["nombre_recurso"])
    err = latest_error(run, ["nombre_recurso"])
    m = catalog.join(ok, "nombre_recurso", "left").join(err, "nombre_recurso", "left")
    has_ok, has_err = F.col("_ok").isNotNull(), F.col("_err").isNotNull()
    return m.select(
        F.lit(snapshot_id).alias("snapshot_id"), "nombre_recurso", "fuente", "categoria", "formato",
        F.col("anio").cast("int").alias("anio"),
        F.when(has_ok, F.lit("ok")).otherwise(F.lit("error")).alias("estado"),
        F.when(has_ok, F.col("_ok.h")).when(has_err, F.col("_err.h")).cast("int").alias("codigo_http"),
        F.when(has_ok, F.col("_ok.b")).cast("long").alias("tamanio_bytes"),
        F.when(has_ok, F.col("_ok.c")).alias("checksum_sha256"),
        F.when(has_ok, F.col("_ok.a")).when(has_err, F.col("_err.a")).alias("archivo_bronze"),
        F.when(has_ok, F.col("_ok.m")).when(has_err, F.col("_err.m")).otherwise(F.lit("missing")).alias("mensaje"))


def file_manifest(spark: SparkSession, base_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """One manifest row per expected file for a run (default: the latest), written as JSON."""
    log = read_table(spark, base_dir, LANDING_LOG)
    sid = snapshot_id or _latest_run(log)
    out = manifest(read_table(spark, base_dir, CATALOG), log, sid)
    write_json(out.coalesce(1), f"{work_root(spark)}/manifests/snapshot_id={sid}/{new_run_id()}")
    return out


def run_summary(catalog: DataFrame, log: DataFrame) -> DataFrame:
    """Per (run, source): files expected, ok and failed, and the sorted per-file list."""
    runs = log.select("snapshot_id").distinct()
    # The catalog is a fixed list of expected files (tens of rows), so pairing every run with it
    # is bounded by runs x catalog, which is the size of the answer itself.
    expected = runs.crossJoin(F.broadcast(catalog.select("nombre_recurso", "fuente")))
    ok = latest_ok(log, ["snapshot_id", "nombre_recurso"])
    files = expected.join(ok, ["snapshot_id", "nombre_recurso"], "left").select(
        "snapshot_id", "fuente", "nombre_recurso",
        F.when(F.col("_ok").isNotNull(), F.lit("ok")).otherwise(F.lit("error")).alias("estado"),
        F.col("_ok.c").alias("checksum_sha256"))
    return files.groupBy("snapshot_id", "fuente").agg(
        F.count(F.lit(1)).cast("int").alias("total"),
        F.count_if(F.col("estado") == "ok").cast("int").alias("ok"),
        F.count_if(F.col("estado") != "ok").cast("int").alias("failed"),
        F.sort_array(F.collect_list(F.struct("nombre_recurso", "estado", "checksum_sha256"))).alias("files"))


def ingest_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per run and source: expected, stored and failed files with the file list. Each run's summary is stored as JSON."""
    out = materialize(run_summary(read_table(spark, base_dir, CATALOG), read_table(spark, base_dir, LANDING_LOG)))
    write_json(run_records(out), f"{work_root(spark)}/run_summaries/{new_run_id()}")
    return out


def run_records(summary: DataFrame) -> DataFrame:
    """One record per run: its totals over all sources, and the summary of each source, by name."""
    return summary.groupBy("snapshot_id").agg(
        *[F.sum(c).alias(c) for c in ("total", "ok", "failed")],
        F.sort_array(F.collect_list(F.struct("fuente", "total", "ok", "failed", "files"))).alias("sources"))


def diff_runs(log: DataFrame, old: str, new: str) -> DataFrame:
    ok = latest_ok(log.where(F.col("snapshot_id").isin(old, new)), ["snapshot_id", "nombre_recurso"]).select(
        "snapshot_id", "nombre_recurso", F.col("_ok.c").alias("c"))
    a = ok.where(F.col("snapshot_id") == old).select("nombre_recurso", F.col("c").alias("old_checksum"))
    b = ok.where(F.col("snapshot_id") == new).select("nombre_recurso", F.col("c").alias("new_checksum"),
                                                     F.lit(True).alias("_in_b"))
    a = a.withColumn("_in_a", F.lit(True))
    j = a.join(b, "nombre_recurso", "full")
    status = (F.when(F.col("_in_a").isNull(), "added").when(F.col("_in_b").isNull(), "removed")
              .when(~F.col("old_checksum").eqNullSafe(F.col("new_checksum")), "changed").otherwise("unchanged"))
    return j.select("nombre_recurso", status.alias("status"), "old_checksum", "new_checksum")


def snapshot_diff(spark: SparkSession, base_dir: str, old: str | None = None, new: str | None = None) -> DataFrame:
    """Files added, removed, changed or unchanged between two runs (default: the two latest)."""
    log = read_table(spark, base_dir, LANDING_LOG)
    if old is None or new is None:
        last_two = [r[0] for r in log.select("snapshot_id").distinct().orderBy(F.desc("snapshot_id")).limit(2).collect()]
        new, old = last_two[0], last_two[-1]
    return diff_runs(log, old, new)


def version_history(log: DataFrame) -> DataFrame:
    """Published versions of each file: a version lasts while successive runs store the same checksum.

    Runs in which the file failed or is missing don't end a version, and a checksum that comes back is a new one.
    """
    stored = latest_ok(log.where("checksum_sha256 IS NOT NULL"), ["nombre_recurso", "snapshot_id"]).select(
        "nombre_recurso", "snapshot_id", F.col("_ok.c").alias("checksum_sha256"))
    runs = Window.partitionBy("nombre_recurso").orderBy("snapshot_id")
    changed = ~F.col("checksum_sha256").eqNullSafe(F.lag("checksum_sha256").over(runs))
    numbered = stored.withColumn("changed", changed.cast("int")).withColumn("version", F.sum("changed").over(runs).cast("int"))
    versions = numbered.groupBy("nombre_recurso", "version", "checksum_sha256").agg(
        F.min("snapshot_id").alias("first_snapshot"), F.max("snapshot_id").alias("last_snapshot"), F.count("*").alias("runs"))
    return versions.withColumn("is_current", F.col("version") == F.max("version").over(Window.partitionBy("nombre_recurso")))


def source_version_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which versions of every source file were published, and from which run to which each was current."""
    return version_history(read_table(spark, base_dir, LANDING_LOG))


#: The same history in SQL.
VERSION_HISTORY_SQL = """
WITH stored AS (
  SELECT nombre_recurso, snapshot_id, checksum_sha256 FROM snapshot_files
  WHERE estado = 'ok' AND checksum_sha256 IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY nombre_recurso, snapshot_id
                             ORDER BY fecha_descarga DESC NULLS LAST, checksum_sha256 DESC) = 1
), marked AS (
  SELECT *, checksum_sha256 IS DISTINCT FROM lag(checksum_sha256) OVER (
    PARTITION BY nombre_recurso ORDER BY snapshot_id) AS changed FROM stored
), numbered AS (
  SELECT *, CAST(count(*) FILTER (changed) OVER (PARTITION BY nombre_recurso ORDER BY snapshot_id) AS INTEGER) AS version
  FROM marked
)
SELECT nombre_recurso, version, checksum_sha256, min(snapshot_id) AS first_snapshot, max(snapshot_id) AS last_snapshot,
       count(*) AS runs, version = max(version) OVER (PARTITION BY nombre_recurso) AS is_current
FROM numbered GROUP BY nombre_recurso, version, checksum_sha256
"""


def resume_list(catalog: DataFrame, log: DataFrame, snapshot_id: str) -> DataFrame:
    run = log.where(F.col("snapshot_id") == snapshot_id)
    state = run.groupBy("nombre_recurso").agg(F.count_if(F.col("estado") == OK).alias("_ok"),
                                               F.count(F.lit(1)).alias("_rows"))
    earlier = latest_ok(log.where(F.col("snapshot_id") < snapshot_id), ["nombre_recurso"]).select(
        "nombre_recurso", F.col("_ok.c").alias("last_ok_checksum"))
    todo = catalog.join(state, "nombre_recurso", "left").where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return todo.join(earlier, "nombre_recurso", "left").select(
        "nombre_recurso", "fuente", "url_descarga",
        F.when(F.col("_rows") > 0, F.lit("failed")).otherwise(F.lit("not_attempted")).alias("reason"),
        "last_ok_checksum")


def ingest_resume_list(spark: SparkSession, base_dir: str, snapshot_id: str | None = None) -> DataFrame:
    """Expected files a restart of a run (default: the latest) must still fetch."""
    log = read_table(spark, base_dir, LANDING_LOG)
    sid = snapshot_id or _latest_run(log)
    return resume_list(read_table(spark, base_dir, CATALOG), log, sid)


# ---- landed ledger files -----------------------------------------------------------------------


def ledger_header_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per landed ledger file: separator, year-column renaming, required columns present or missing."""
    return header_check(read_table(spark, base_dir, LEDGER_LINES))


def consolidate_ledger_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse every landed ledger file by its own header and stack them by column name."""
    return parse_lines(read_table(spark, base_dir, LEDGER_LINES))
