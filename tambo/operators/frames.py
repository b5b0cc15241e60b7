"""Frame-level operators: projection, scoping, filtering, casting, top-k, samples and set operations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def project(df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = (),
            rename: dict[str, str] | None = None) -> DataFrame:
    """Keep, drop or rename columns, ignoring names the frame does not have."""
    cols = set(df.columns)
    out = df.select(*[c for c in keep if c in cols]) if keep is not None else df
    out = out.drop(*[c for c in drop if c in cols])
    if rename:
        out = out.withColumnsRenamed({k: v for k, v in rename.items() if k in set(out.columns)})
    return out


def normalize_headers(df: DataFrame, aliases: dict[str, str], required: Sequence[str] = ()) -> DataFrame:
    """Trim column names (and a leading byte-order mark), apply aliases; raise if a required name is missing."""
    names = [aliases.get(n.lstrip("\ufeff").strip(), n.lstrip("\ufeff").strip()) for n in df.columns]
    missing = [r for r in required if r not in names]
    if missing:
        raise ValueError(f"missing columns {missing}")
    return df.toDF(*names)


def select_by_kind(df: DataFrame, kind: str | None = None, suffixes: Sequence[str] = (),
                   exclude: Sequence[str] = ()) -> list[str]:
    """Column names by type ('numeric', 'string') and/or name suffix (case-insensitive)."""
    out = []
    for f in df.schema.fields:
        if f.name in set(exclude):
            continue
        if kind == "numeric" and not isinstance(f.dataType, T.NumericType):
            continue
        if kind == "string" and not isinstance(f.dataType, T.StringType):
            continue
        if suffixes and not any(f.name.lower().endswith(s.lower()) for s in suffixes):
            continue
        out.append(f.name)
    return out


def filter_scope(df: DataFrame, col: str, value) -> DataFrame:
    """Keep the population of interest (exact comparison; pushed down to the Parquet scan)."""
    return df.where(F.col(col) == value)


def drop_nulls(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    return df.dropna(how="any", subset=list(cols) if cols else None)


def filter_valid(df: DataFrame, violation: Column, on_null: bool = True) -> DataFrame:
    """Drop rows failing a rule; `on_null` says whether a NULL outcome counts as a failure."""
    return df.where(~F.coalesce(violation, F.lit(on_null)))


def cast_columns(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Lenient casts (NULL on failure); NULL stays NULL, never the text 'nan'."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items() if c in set(df.columns)})


def top_k(df: DataFrame, by: Sequence[Column | str], k: int | None, tie_break: Sequence[str] = ()) -> DataFrame:
    """The first k rows by `by` then `tie_break` (a top-k report; k=None is a full sort)."""
    ordered = df.orderBy(*by, *tie_break)
    return ordered if k is None else ordered.limit(k)


def sample_violations(df: DataFrame, rules, cols: Sequence[str], order_by: Sequence[str], n: int = 5) -> DataFrame:
    """First n offending rows per rule by `order_by`; per-rule limits run before and after the shuffle."""
    failed = F.filter(F.array(*[F.when(r.predicate, F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    pairs = df.select(F.explode(failed).alias("rule"), *cols)
    w = Window.partitionBy("rule").orderBy(*order_by)
    return pairs.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n)


def union_distinct(dfs: Sequence[DataFrame]) -> DataFrame:
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out.distinct()


def values_outside(df: DataFrame, expr: Column, allowed: Sequence | DataFrame) -> DataFrame:
    """Observed non-NULL values (with row counts) that are not in the allowed set."""
    vals = df.select(expr.alias("value")).where(F.col("value").isNotNull())
    if isinstance(allowed, DataFrame):
        keep = vals.join(allowed.select(F.col(allowed.columns[0]).alias("value")), "value", "left_anti")
    else:
        keep = vals.where(~F.col("value").isin(list(allowed)))
    return keep.groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("count"))


def check_columns_present(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """One row per required column: whether the frame has it."""
    have = set(df.columns)
    return df.sparkSession.createDataFrame([(c, c in have) for c in required], "column_name string, present boolean")
