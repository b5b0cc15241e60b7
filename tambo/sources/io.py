"""Reading and writing tables: versioned Parquet outputs, JSON reports, delimited files.

Outputs go under the shared folder the cluster names in `spark.checkpoint.dir`.
A table is "replaced" by writing a new version folder, `<root>/<name>/run=<id>`,
and readers take the newest run: earlier versions are never deleted, a failed
write never leaves a half-replaced table, and a lost executor only redoes its
own tasks. Tables that belong together are written to one version folder, and a
pointer written last makes it current, so readers never see two versions mixed.
"""

from __future__ import annotations

import datetime as _dt
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.functions.columns import trim_ws


def work_root(spark: SparkSession) -> str:
    """The shared output folder: `spark.checkpoint.dir` from the session.

    Only a local session without that setting gets a fresh temporary folder;
    on a cluster the setting must name shared storage.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        root = tempfile.mkdtemp(prefix="tambo-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/") + "/tambo"


def new_run_id() -> str:
    """Sortable run id: UTC time to the microsecond plus a random suffix."""
    return _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None, mode: str = "errorifexists") -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def publish_table(df: DataFrame, name: str, root: str | None = None, partition_by: list[str] | None = None,
                  run_id: str | None = None) -> str:
    """Write `df` as the newest version of table `name`; returns the version folder."""
    root = root or work_root(df.sparkSession)
    path = f"{root}/{name}/run={run_id or new_run_id()}"
    return write_parquet(df, path, partition_by)


@contextmanager
def unsorted_partitions(spark: SparkSession, most: int) -> Iterator[None]:
    """Within this block a task that writes up to `most` partitions keeps a file open for each.

    Otherwise Spark sorts all rows by partition first, which spills when a task's rows exceed its memory.
    """
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def compiled_methods(spark: SparkSession) -> Iterator[None]:
    """Within this block, steps whose generated code is one method above 8,000 bytes run as several smaller ones.

    The JVM never compiles a larger method, so wide tables would be interpreted row by row.
    """
    setting = "spark.sql.codegen.hugeMethodLimit"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "8000")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_current(spark: SparkSession, name: str, root: str | None = None) -> DataFrame:
    """The newest published version of table `name` (partition pruning reads only that folder)."""
    root = root or work_root(spark)
    versions = spark.read.parquet(f"{root}/{name}")
    latest = versions.agg(F.max("run")).first()[0]
    return versions.where(F.col("run") == latest).drop("run")


def point_to(spark: SparkSession, name: str, run_id: str) -> None:
    """Make version `run_id` of a set of tables the current one. Call it last, when all its tables are stored."""
    spark.createDataFrame([(run_id,)], "version string").coalesce(1).write.mode("errorifexists").parquet(
        f"{work_root(spark)}/{name}/current/run={run_id}")


def version_folder(spark: SparkSession, name: str, run_id: str | None = None) -> str:
    """The folder of a version of a set of tables: the current one, unless `run_id` names another."""
    if run_id is None:
        run_id = spark.read.parquet(f"{work_root(spark)}/{name}/current").agg(F.max("version")).first()[0]
    return f"{work_root(spark)}/{name}/version={run_id}"


def write_json(df: DataFrame, path: str) -> str:
    """UTF-8 JSON lines, one file per task; never overwrites."""
    df.write.mode("errorifexists").json(path)
    return path


#: Texts that stand for a missing value in delimited exports, as pandas reads them by default.
MISSING_MARKS = ["", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA",
                 "NULL", "NaN", "None", "n/a", "nan", "null"]

#: Encodings that Spark knows by another name.
ENCODINGS = {"latin-1": "ISO-8859-1", "latin1": "ISO-8859-1", "utf-8-sig": "UTF-8"}

# A quote inside a field is doubled, and fields keep their outer white space.
CSV_OPTIONS = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
               "ignoreTrailingWhiteSpace": False}


def write_delimited(df: DataFrame, path: str, sep: str = ",") -> str:
    """Headed UTF-8 text that `read_delimited` reads back unchanged; NULL is an empty field. Never overwrites."""
    df.write.options(**CSV_OPTIONS, sep=sep, emptyValue="").mode("errorifexists").csv(path)
    return path


def read_delimited(spark: SparkSession, path: str, sep: str = ",", encoding: str = "UTF-8",
                   types: dict[str, str] | None = None, missing: Sequence[str] = ("",)) -> DataFrame:
    """Headed delimited text: the columns of `types` by name, with these types, or else all columns as text.

    A field is NULL if its whole text is one of `missing` (case and spaces matter), or if it doesn't fit its type. Text
    keeps its outer spaces, quotes and line breaks. All files of `path` must have the same header; reading fails
    otherwise. As a field may hold line breaks, a task reads a whole file. A UTF-8 byte-order mark is dropped.
    """
    text = spark.read.options(**CSV_OPTIONS, sep=sep, encoding=ENCODINGS.get(encoding.lower(), encoding), multiLine=True,
                              enforceSchema=False, inferSchema=False).csv(path)
    types = types or {c: "string" for c in text.columns}
    fields = {c: F.when(~F.col(f"`{c}`").isin(list(missing)), F.col(f"`{c}`")) for c in types}
    return text.select(*[(f if types[c] == "string" else trim_ws(f).try_cast(types[c])).alias(c) for c, f in fields.items()])


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of a table reused by several branches: write it to the shared folder, read it back.

    A Parquet stage is written and read with the vectorized columnar path, and a lost
    executor costs only a re-read, never a replay of the steps before it.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/stage/{new_run_id()}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Give a table with fewer partitions than task slots one partition per slot.

    Large inputs already have far more splits than slots and pass through untouched;
    a small single-file table would otherwise run every later stage on one core.
    Hashing on `keys` (when given) keeps the split deterministic across task retries.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= slots:
        return df
    return df.repartition(slots, *keys) if keys else df.repartition(slots)


def file_checksums(spark: SparkSession, path: str, glob: str = "*") -> DataFrame:
    """Path, size and SHA-256 of every stored file under `path`, hashed on the executors.

    `binaryFile` reads each file whole, so files above 2 GiB cannot be hashed this way.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", glob).option("recursiveFileLookup", True).load(path)
    return files.select(F.col("path"), F.col("length").alias("tamanio_bytes"),
                        F.sha2(F.col("content"), 256).alias("checksum_sha256"))


def consolidate_csv_files(spark: SparkSession, paths: list[str], sep: str = ",", encoding: str = "UTF-8") -> DataFrame:
    """Stack headed CSV files by column name (never by position), recording each row's file.

    Files are read one header group at a time, because a multi-file CSV read maps
    columns by position and would swap them when headers differ.
    """
    out = None
    for p in paths:
        df = read_delimited(spark, p, sep, encoding)
        df = df.toDF(*[c.lstrip("\ufeff").strip() for c in df.columns]).withColumn(
            "ARCHIVO_ORIGEN", F.col("_metadata.file_name"))
        out = df if out is None else out.unionByName(df, allowMissingColumns=True)
    return out
