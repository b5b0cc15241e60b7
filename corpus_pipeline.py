"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the stage before it kept, and the folder with the tables. `run` writes every
stage's result to the shared checkpoint folder and reads it back for the next one, so a lost executor costs little.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm import line_dedup, mixture, near_duplicates, packing, toxicity
from tambo.llm.words import read_tokenizer
from tambo.sources.io import work_root

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that score 0.7 or more for toxicity. NULL texts are scored as empty ones."""
    weights, bias = toxicity.train(docs, spark.read.parquet(f"{tables}/labels.parquet"))
    return docs.where(toxicity.toxicity_score(F.col("text"), weights, bias) < 0.7).select(*COLUMNS)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take out lines that repeat earlier ones. Documents of which nothing is left are dropped; others are kept."""
    left = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & (F.trim("text") == "")
    return left.where(~F.coalesce(emptied, F.lit(False))).withColumn(
        "n_chars", F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    ).select(*COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Of each group of near-duplicate documents keep the one with the smallest doc_id."""
    groups = near_duplicates.near_duplicates(docs).where("doc_id != component_id").select(
        F.col("doc_id").alias("_copy")).distinct()
    return docs.join(groups, docs["doc_id"] == groups["_copy"], "left_anti").select(*COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Draw documents by their sources' weights, in training order; one drawn twice has two rows.

    Rows are told apart by their content, so those that share a doc_id or have none are drawn each for itself. Rows
    equal in every column are drawn as often as all of them together.
    """
    row = F.struct("doc_id", F.xxhash64(*COLUMNS).alias("content"))
    drawn = mixture.mix_sources(docs.select(row.alias("doc_id"), "text", "source")).select(
        F.col("doc_id").alias("_drawn"), F.explode("positions").alias("_position"))
    once = docs.select(*COLUMNS, row.alias("_row")).dropDuplicates(["_row"])
    return once.join(drawn, F.col("_row") == F.col("_drawn")).orderBy("_position", "_row").select(*COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Tokenize the documents and place them in sequences of 2,048 tokens."""
    return packing.pack_documents(docs, read_tokenizer("word_bpe_49k.json"))


STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop repeated lines", drop_repeated_lines),
    ("keep one document per group", keep_one_per_group),
    ("mix sources", mix),
    ("pack into sequences", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents and return the packed pieces."""
    docs, folder = spark.read.parquet(f"{tables}/documents.parquet"), f"{work_root(spark)}/corpus-{uuid.uuid4().hex}"
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
