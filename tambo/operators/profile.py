"""Profiles and descriptive statistics: one pass per table, one row per column or group."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tambo.functions.columns import pct
from tambo.operators.quantiles import global_quantiles


def _stack(counts: DataFrame, names: Sequence[str], value_cols: dict[str, list[str]], keep: Sequence[str] = ()):
    """Turn a one-row wide aggregate into one row per name (the inverse of a pivot)."""
    rows = F.array(*[
        F.struct(F.lit(n).alias("column_name"),
                 *[F.col(cols[i]).alias(k) for k, cols in value_cols.items()])
        for i, n in enumerate(names)
    ])
    return counts.select(*keep, F.inline(rows))


def null_profile(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Per column: missing (NULL) count, total rows and percentage; one scan for all columns."""
    cols = list(cols or df.columns)
    counts = df.agg(F.count(F.lit(1)).cast("long").alias("_total"),
                    *[F.count_if(F.col(f"`{c}`").isNull()).cast("long").alias(f"_m{i}") for i, c in enumerate(cols)])
    out = _stack(counts, cols, {"missing": [f"_m{i}" for i in range(len(cols))]}, keep=["_total"])
    return out.select("column_name", "missing", F.col("_total").alias("total"),
                      pct("missing", "_total").alias("percentage"))


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def negative_profile(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Per numeric column with any negative value: negatives, total and percentage."""
    cols = numeric_columns(df, exclude)
    counts = df.agg(F.count(F.lit(1)).cast("long").alias("_total"),
                    *[F.count_if(F.col(f"`{c}`") < 0).cast("long").alias(f"_n{i}") for i, c in enumerate(cols)])
    out = _stack(counts, cols, {"negatives": [f"_n{i}" for i in range(len(cols))]}, keep=["_total"])
    return out.where(F.col("negatives") > 0).select(
        "column_name", "negatives", F.col("_total").alias("total"), pct("negatives", "_total").alias("percentage"))


def table_summary(df: DataFrame) -> DataFrame:
    """Per column: stored type, rows, non-NULL count, distinct non-NULL count, min and max as text.

    Strings compare by code point (Spark's binary string order); numbers numerically.
    Each column is read by itself and its values are counted first. Distinct counts of
    all columns in one aggregate would copy every row once per column.
    """
    parts = []
    for f in df.schema.fields:
        values = df.select(F.col(f"`{f.name}`").alias("v")).groupBy("v").agg(F.count(F.lit(1)).alias("n"))
        parts.append(values.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
            F.coalesce(F.sum(F.when(F.col("v").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("non_null"),
            F.count("v").cast("long").alias("distinct_values"), F.min("v").cast("string").alias("min_value"),
            F.max("v").cast("string").alias("max_value")).select(
            F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("data_type"), "*"))
    return functools.reduce(DataFrame.union, parts)


def describe_numeric(df: DataFrame, cols: Sequence[str], label: str = "amount") -> DataFrame:
    """Per column: n, mean, sample deviation, min, exact quartiles and max (NULL when empty).

    Moments come from one aggregate over all columns; the quartiles of all columns
    from one batched exact-quantile pass.
    """
    qs = global_quantiles(df, {c: [0.25, 0.5, 0.75] for c in cols})
    moments = df.agg(*[x for i, c in enumerate(cols) for x in (
        F.count(c).cast("long").alias(f"_n{i}"), F.avg(c).alias(f"_a{i}"), F.stddev_samp(c).alias(f"_s{i}"),
        F.min(c).cast("double").alias(f"_mn{i}"), F.max(c).cast("double").alias(f"_mx{i}"))])
    rows = F.array(*[F.struct(
        F.lit(c).alias(label), F.col(f"_n{i}").alias("n"), F.col(f"_a{i}").alias("mean"),
        F.col(f"_s{i}").alias("stddev"), F.col(f"_mn{i}").alias("min"),
        *[F.lit(q).cast("double").alias(nm) for q, nm in zip(qs[c][1], ["q1", "median", "q3"])],
        F.col(f"_mx{i}").alias("max")) for i, c in enumerate(cols)])
    return moments.select(F.inline(rows))


def box_stats(df: DataFrame, cols: Sequence[str], label: str = "amount", k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values within k IQR of the box, and outlier counts."""
    qs = global_quantiles(df, {c: [0.25, 0.5, 0.75] for c in cols})
    aggs, rows = [], []
    for i, c in enumerate(cols):
        q1, med, q3 = qs[c][1]
        v = F.col(c).cast("double")
        if q1 is None:
            aggs += [F.lit(None).cast("double").alias(f"_lw{i}"), F.lit(None).cast("double").alias(f"_uw{i}"),
                     F.lit(0).cast("long").alias(f"_ol{i}"), F.lit(0).cast("long").alias(f"_oh{i}")]
        else:
            lo_f, hi_f = q1 - k * (q3 - q1), q3 + k * (q3 - q1)
            aggs += [F.min(F.when(v >= lo_f, v)).alias(f"_lw{i}"), F.max(F.when(v <= hi_f, v)).alias(f"_uw{i}"),
                     F.count_if(v < lo_f).cast("long").alias(f"_ol{i}"),
                     F.count_if(v > hi_f).cast("long").alias(f"_oh{i}")]
        rows.append(F.struct(
            F.lit(c).alias(label), F.lit(q1).cast("double").alias("q1"), F.lit(med).cast("double").alias("median"),
            F.lit(q3).cast("double").alias("q3"),
            F.lit(None if q1 is None else q3 - q1).cast("double").alias("iqr"),
            F.col(f"_lw{i}").alias("lower_whisker"), F.col(f"_uw{i}").alias("upper_whisker"),
            F.col(f"_ol{i}").alias("outliers_low"), F.col(f"_oh{i}").alias("outliers_high")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def histogram(df: DataFrame, value: str | F.Column, bins: int, lo: float, hi: float) -> DataFrame:
    """Equal-width bins over [lo, hi]; the last bin also holds `hi`; values outside are dropped.

    Every bin appears, empty ones with count 0.
    """
    v = (F.col(value) if isinstance(value, str) else value).cast("double")
    width = (hi - lo) / bins
    b = F.least(F.floor((F.col("_v") - lo) / width).cast("int") + 1, F.lit(bins))
    counts = (df.select(v.alias("_v")).where(F.col("_v").isNotNull() & F.col("_v").between(lo, hi))
              .groupBy(b.alias("bin")).agg(F.count(F.lit(1)).cast("long").alias("count")))
    spark = df.sparkSession
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return all_bins.join(F.broadcast(counts), "bin", "left").select(
        "bin", (lo + (F.col("bin") - 1) * width).cast("double").alias("lower"),
        (lo + F.col("bin") * width).cast("double").alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"))


def value_counts(df: DataFrame, col: str, valid: F.Column | None = None) -> DataFrame:
    """Frequency of each non-NULL value, its share of non-NULL rows, optionally whether it is valid."""
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).cast("long").alias("count"))
    total = counts.agg(F.sum("count").alias("_t"))
    out = counts.crossJoin(F.broadcast(total)).withColumn("share", F.col("count") / F.col("_t") * 100).drop("_t")
    if valid is not None:
        out = out.withColumn("valid", F.coalesce(valid, F.lit(False)))
    return out


def distinct_values(df: DataFrame, col: str) -> DataFrame:
    return df.select(col).distinct().orderBy(col)


def period_coverage(df: DataFrame, year: str, month: str, first: int, last: int) -> DataFrame:
    """Per year in [first, last] plus every observed year outside it: rows, valid months, flags."""
    observed = df.where(F.col(year).isNotNull()).groupBy(F.col(year).cast("int").alias("year")).agg(
        F.count(F.lit(1)).cast("long").alias("n_rows"),
        F.count_distinct(F.when(F.col(month).between(1, 12), F.col(month))).cast("int").alias("n_months"))
    expected = df.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("year"))
    cov = expected.join(observed, "year", "full").select(
        "year", F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce("n_months", F.lit(0)).cast("int").alias("n_months"))
    in_range = F.col("year").between(first, last)
    mean_rows = cov.where(in_range & (F.col("n_rows") > 0)).agg(F.avg("n_rows").alias("_mean"))
    return cov.crossJoin(F.broadcast(mean_rows)).select(
        "year", "n_rows", "n_months",
        (~in_range).alias("out_of_range"),
        (F.col("n_rows") == 0).alias("absent"),
        (in_range & (F.col("n_rows") > 0) & (F.col("n_months") < 12)).alias("incomplete"),
        F.coalesce(in_range & (F.col("n_rows") > 0) & (F.col("n_rows") < F.col("_mean") / 2),
                   F.lit(False)).alias("low_volume"),
    )


def group_summary(df: DataFrame, keys: Sequence[str], means: dict[str, str], mode: tuple[str, str] | None = None,
                  count_name: str = "n_rows", counts: dict[str, str] | None = None) -> DataFrame:
    """Per group (NULL keys dropped): row count, non-NULL counts, means, and a mode (ties to smallest)."""
    keyed = df.dropna(subset=list(keys))
    aggs = [F.count(F.lit(1)).cast("long").alias(count_name)]
    aggs += [F.count(src).cast("long").alias(name) for name, src in (counts or {}).items()]
    aggs += [F.avg(src).alias(name) for name, src in means.items()]
    out = keyed.groupBy(*keys).agg(*aggs)
    if mode is not None:
        name, src = mode
        out = out.join(mode_per_group(keyed, keys, src, name), list(keys), "left")
    return out


def mode_per_group(df: DataFrame, keys: Sequence[str], col: str, name: str = "mode") -> DataFrame:
    """Most frequent non-NULL value per group, ties to the smallest value.

    Counted per (group, value) with partial aggregation, then the best value kept with
    `max_by`-style struct ordering, so a hot group never sits whole in one task.
    """
    counts = df.where(F.col(col).isNotNull()).groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_c"))
    # Highest count first; among equal counts the smallest value: max of (count, -rank) is awkward
    # for strings, so keep the min of (-count, value).
    best = counts.groupBy(*keys).agg(F.min(F.struct((-F.col("_c")).alias("_nc"), F.col(col).alias("_val"))).alias("_b"))
    return best.select(*keys, F.col("_b._val").alias(name))
