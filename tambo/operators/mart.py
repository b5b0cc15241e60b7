"""Dimensional modelling: dimensions with surrogate keys and unknown members, facts, constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.columns import UNKNOWN_LABEL
from tambo.sources.io import materialize


def first_by(df: DataFrame, keys: Sequence[str], order: Sequence[str], attrs: Sequence[str]) -> DataFrame:
    """Per key, the attributes of the first row by `order` (partial aggregation, skew-safe)."""
    best = df.groupBy(*keys).agg(F.min(F.struct(*[F.col(c) for c in order],
                                                *[F.col(a).alias(a) for a in attrs])).alias("_f"))
    return best.select(*keys, *[F.col(f"_f.{a}").alias(a) for a in attrs])


def number_members(df: DataFrame, order: Sequence[str], id_col: str) -> DataFrame:
    """Surrogate keys 1..n in `order` (NULLs first), numbered without a single-task window."""
    return sequential_ids(df, [F.col(c).asc_nulls_first() for c in order], id_col).withColumn(
        id_col, F.col(id_col).cast("int"))


def sequential_ids(df: DataFrame, order: Sequence, id_col: str) -> DataFrame:
    """Ids 1..n in `order` without funnelling the table through one task.

    The rows are range-partitioned and sorted; each partition's row count gives a
    running offset (one small row per partition), and a row's id is its partition
    offset plus its position inside the partition. Partition and position are
    staged with the rows before they are counted, so both uses read the same
    numbers whatever the runtime does to the shuffle's partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id())
    low_bits = (1 << 33) - 1
    keyed = materialize(sorted_df.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(low_bits)))
    counts = keyed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).select("_part", "_off")
    return keyed.join(F.broadcast(offsets), "_part").withColumn(
        id_col, (F.col("_off") + F.col("_pos") + 1).cast("long")).drop("_mid", "_part", "_pos", "_off")


def add_unknown_member(dim: DataFrame, values: dict) -> DataFrame:
    """Append the -1 member with the given column values (others NULL)."""
    spark = dim.sparkSession
    row = spark.range(1).select(*[
        (F.lit(values[f.name]) if f.name in values else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in dim.schema.fields])
    return dim.unionByName(row)


def label(c: str) -> F.Column:
    """Trimmed text; NULL or empty becomes the unknown label."""
    from tambo.functions.columns import trim_ws
    t = trim_ws(c)
    return F.when(t.isNull() | (t == ""), F.lit(UNKNOWN_LABEL)).otherwise(t)


def pk_violations(df: DataFrame, id_col: str) -> DataFrame:
    """Rows whose id repeats or is NULL."""
    counts = df.groupBy(id_col).agg(F.count(F.lit(1)).alias("_c"))
    return counts.agg(F.coalesce(F.sum(F.when(F.col(id_col).isNull() | (F.col("_c") > 1), F.col("_c"))),
                                 F.lit(0)).cast("long").alias("violations"))
