"""Streaming jobs over landed data: the landing log and the landed ledger lines.

Both read a table folder with the file stream source and keep their progress in
a checkpoint under the shared work folder, so a restart resumes where the last
committed batch ended: no file is read twice and none is skipped.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from tambo.sources.io import work_root
from tambo.sources.ledger_files import parse_lines
from tambo.sources.tables import LANDING_LOG, LEDGER_LINES, table_path

LEDGER_KEY = ["ARCHIVO_ORIGEN", "LINEA"]

#: Folders that hold lines which wait for their file's header; a file's lines share one.
FILE_BUCKETS = 64


def _stream_of(spark: SparkSession, base_dir: str, name: str, files_per_batch: int = 1000) -> DataFrame:
    """A table read as a stream: new files under its path become new micro-batches.

    A table stored as a folder is streamed as is; a table stored as a single local
    file is streamed from its folder, filtered to that file name.
    """
    path = table_path(base_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    local = path.removeprefix("file:")
    if os.path.isfile(local):
        folder, file_name = local.rsplit("/", 1)
        return reader.option("pathGlobFilter", file_name).parquet(folder)
    return reader.parquet(path)


def _state_dir(spark: SparkSession, job: str, base_dir: str) -> str:
    tag = hashlib.sha1(base_dir.encode()).hexdigest()[:12]
    return f"{work_root(spark)}/streams/{job}-{tag}"


def landing_status(log: DataFrame) -> DataFrame:
    """Per resource: distinct attempts, ok attempts, latest ok time and its checksum.

    Works on a stream or a table: exact duplicates are dropped first (stateful on a
    stream), then an update-able aggregate keeps the counts and the latest ok row.
    """
    distinct_rows = log.dropDuplicates()
    ok = F.col("estado") == "ok"
    agg = distinct_rows.groupBy("nombre_recurso").agg(
        F.count(F.lit(1)).cast("long").alias("attempts"),
        F.count_if(ok).cast("long").alias("ok"),
        F.max(F.when(ok, F.struct(F.col("fecha_descarga").alias("t"), F.col("checksum_sha256").alias("c")))).alias("_l"))
    return agg.select("nombre_recurso", "attempts", "ok", F.col("_l.t").alias("last_ok_at"),
                      F.col("_l.c").alias("last_checksum"))


def landing_log_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Keep per-resource download counts and the latest stored checksum up to date from the landing log stream.

    Each micro-batch rewrites the complete, small result (one row per resource) as a
    new version; the returned table is the latest version.
    """
    state = _state_dir(spark, "landing_log", base_dir)
    out = f"{state}/result"

    def publish(batch: DataFrame, batch_id: int) -> None:
        # A batch that is replayed after a stop writes its rows again; equal rows count once on reading.
        batch.write.mode("append").parquet(f"{out}/batch={batch_id:012d}")

    q = (landing_status(_stream_of(spark, base_dir, LANDING_LOG)).writeStream.outputMode("complete")
         .option("checkpointLocation", f"{state}/checkpoint").foreachBatch(publish)
         .trigger(availableNow=True).start())
    q.awaitTermination()
    versions = spark.read.parquet(out)
    latest = versions.agg(F.max("batch")).first()[0]
    return versions.where(F.col("batch") == latest).drop("batch").distinct()


def _bucket() -> Column:
    return F.pmod(F.xxhash64("archivo"), F.lit(FILE_BUCKETS)).cast("int")


def parse_arrived(batch: DataFrame, state: str) -> None:
    """Parse newly landed ledger lines (archivo, linea, texto) and append them to the table under `state`.

    Parsing a line needs its file's header, which may have come earlier or may still be on its way. So headers are
    kept, one row per file, and lines without one wait, stored by buckets of files. A batch that brings headers reads
    only the buckets of their files. Each line is parsed when both are there, so the work follows what arrives, not
    what is stored. A batch may be repeated after a stop at any point: it then appends rows again, and readers take
    one of each (file, line).
    """
    spark = batch.sparkSession
    headers, waiting, table = f"{state}/headers", f"{state}/waiting", f"{state}/table"
    batch = batch.persist()  # read for headers, for lines that can be parsed, and for those that must wait
    try:
        first = batch.where("linea = 1")
        first.write.mode("append").parquet(headers)
        known = spark.read.schema(batch.schema).parquet(headers).dropDuplicates(["archivo"])
        lines = batch.where("linea > 1")
        (lines.join(known.select("archivo"), "archivo", "left_anti").withColumn("bucket", _bucket())
         .repartition("bucket").write.mode("append").partitionBy("bucket").parquet(waiting))
        touched = [r.bucket for r in first.select(_bucket().alias("bucket")).distinct().collect()]
        if touched:
            held = spark.read.schema(f"{_ddl(batch)}, bucket int").parquet(waiting).where(F.col("bucket").isin(touched))
            lines = lines.unionByName(held.join(first.select("archivo").distinct(), "archivo", "left_semi").drop("bucket"))
        parse_lines(lines.unionByName(known)).write.mode("append").parquet(table)
    finally:
        batch.unpersist()


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def ledger_lines_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse landed ledger files as they arrive and append them to the consolidated ledger.

    A file's lines may arrive in several parts, its header in any of them. The table is read keyed by (file, line): a
    replayed batch or a file landed twice never adds rows twice.
    """
    state = _state_dir(spark, "ledger_lines", base_dir)
    q = (_stream_of(spark, base_dir, LEDGER_LINES).writeStream.option("checkpointLocation", f"{state}/checkpoint")
         .foreachBatch(lambda batch, _: parse_arrived(batch, state)).trigger(availableNow=True).start())
    q.awaitTermination()
    try:
        stored = spark.read.parquet(f"{state}/table")
    except AnalysisException:
        return parse_lines(spark.read.parquet(table_path(base_dir, LEDGER_LINES)).limit(0))
    return stored.dropDuplicates(LEDGER_KEY)
