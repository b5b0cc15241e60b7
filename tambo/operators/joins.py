"""Joins: size-checked broadcast, many-to-one enrichment, coverage and reference checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tambo.functions.columns import pct

# A side is broadcast only when a count proves it has at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def join_small(left: DataFrame, right: DataFrame, on, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join, broadcasting `right` only when its counted size is within `max_rows`.

    Beyond the bound the join is a shuffle join; adaptive execution then splits a
    skewed key (a hot entity) across tasks.
    """
    n = right.count()
    r = F.broadcast(right) if n <= max_rows else right
    return left.join(r, on, how)


def enrich(left: DataFrame, right: DataFrame, on: Sequence[str], validate: bool = True,
           max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Many-to-one left join; raises when a right key repeats (the row count would change)."""
    if validate:
        dup = right.groupBy(*on).count().agg(F.count_if(F.col("count") > 1)).first()[0]
        if dup:
            raise ValueError(f"right side repeats its key {list(on)}")
    return join_small(left, right, list(on), "left", max_rows)


def join_aggregated(left: DataFrame, right: DataFrame, left_on: Sequence[str], right_on: Sequence[str],
                    aggs: Sequence, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Aggregate `right` to its key, then left-join on differently named keys; the right key is dropped."""
    agg = right.groupBy(*right_on).agg(*aggs)
    renamed = agg.select(*[F.col(r).alias(f"_rk{i}") for i, r in enumerate(right_on)],
                         *[c for c in agg.columns if c not in right_on])
    cond = None
    for i, l in enumerate(left_on):
        c = left[l] == renamed[f"_rk{i}"]
        cond = c if cond is None else cond & c
    return join_small(left, renamed, cond, "left", max_rows).drop(*[f"_rk{i}" for i in range(len(right_on))])


def join_coverage(left_keys: DataFrame, right_keys: DataFrame, key: str) -> DataFrame:
    """Matched and unmatched left rows, and distinct keys per side, for a key column.

    `left_keys` has one row per left row (key may be NULL); `right_keys` any rows.
    The right side is reduced to its distinct keys before the join.
    """
    right = right_keys.select(F.col(key).alias("_rk")).where(F.col("_rk").isNotNull()).distinct().withColumn(
        "_hit", F.lit(True))
    lk = left_keys.select(F.col(key).alias("_lk"))
    joined = lk.join(right, lk["_lk"] == right["_rk"], "left")
    rows = joined.agg(F.count(F.lit(1)).cast("long").alias("left_rows"),
                      F.count_if(F.col("_hit").isNotNull()).cast("long").alias("matched_rows"))
    lkeys = lk.where(F.col("_lk").isNotNull()).distinct()
    keys = lkeys.join(right, lkeys["_lk"] == right["_rk"], "full").agg(
        F.count("_lk").cast("long").alias("left_keys"), F.count("_rk").cast("long").alias("right_keys"),
        F.count_if(F.col("_lk").isNotNull() & F.col("_rk").isNotNull()).cast("long").alias("matched_keys"))
    return rows.crossJoin(keys).select(
        "left_rows", "matched_rows", (F.col("left_rows") - F.col("matched_rows")).alias("unmatched_rows"),
        "left_keys", "right_keys", "matched_keys", pct("matched_rows", "left_rows").alias("match_pct"))


def check_references(child: DataFrame, parent: DataFrame, on: str) -> DataFrame:
    """Child rows whose code is missing from the parent's codes (a left anti-join)."""
    codes = parent.select(F.col(on)).where(F.col(on).isNotNull()).distinct()
    return child.join(codes, on, "left_anti")


def resolve_keys(df: DataFrame, dim: DataFrame, natural: Sequence[str], id_col: str,
                 row_keys: Sequence | None = None, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Add the dimension's surrogate key for each row's natural key; a miss gives -1.

    `row_keys` are the row-side expressions of the natural key (default: same names).
    The unknown member (-1) is left out of the lookup.
    """
    members = dim.where(F.col(id_col) != -1).select(
        *[F.col(n).alias(f"_nk{i}") for i, n in enumerate(natural)], F.col(id_col).alias(f"_{id_col}"))
    exprs = list(row_keys) if row_keys is not None else [F.col(n) for n in natural]
    keyed = df.withColumns({f"_rk{i}": e for i, e in enumerate(exprs)})
    cond = None
    for i in range(len(natural)):
        c = keyed[f"_rk{i}"] == members[f"_nk{i}"]
        cond = c if cond is None else cond & c
    out = join_small(keyed, members, cond, "left", max_rows)
    return out.withColumn(id_col, F.coalesce(F.col(f"_{id_col}"), F.lit(-1)).cast("int")).drop(
        f"_{id_col}", *[f"_rk{i}" for i in range(len(natural))], *[f"_nk{i}" for i in range(len(natural))])
