"""Groups of documents that share three quarters of their five-word runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.set_join import similar_groups


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles and component_id (the smallest doc_id reached by links) of each row of `docs` (doc_id, text).

    Texts without words, and NULL ones, have no shingles and are linked with nothing. A text of fewer than `words`
    words is one shingle. Rows that repeat a doc_id are one document. Rows without a doc_id are left out.
    """
    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.lit(0).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    return similar_groups(texts, words, percent).select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"), F.col("root_id").alias("component_id"))


def document_groups(spark: SparkSession, tables: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables}/documents.parquet"))
