"""Cleaning operators: deduplication, imputation, repairs and outlier handling.

Each repair returns a new DataFrame; where the audit log needs it, a Boolean
column names the rows the repair touched. Group statistics are aggregated once
and joined back (broadcast when the group table is small), never computed by a
window over a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.functions.columns import compose_key, fingerprint, full_match, normalize_code
from tambo.operators.joins import join_small
from tambo.operators.profile import mode_per_group
from tambo.operators.quantiles import exact_quantiles, global_quantiles, group_medians, group_quantiles
from tambo.sources.io import materialize


# ---- duplicates ------------------------------------------------------------------------------


def mark_duplicates(df: DataFrame, keys: Sequence[str], order_by: Sequence[str],
                    tie_break: Sequence[str] = ()) -> DataFrame:
    """Add group_size, is_member (group of two or more) and is_surplus (not the group's first).

    Groups are equal in `keys` (NULL equals NULL). The first row is the smallest by
    `order_by` then `tie_break`, so exactly one row per group is not surplus.
    Group sizes and first rows come from one aggregate (partial aggregation absorbs
    a hot group). Only groups of two or more are joined back, by a fingerprint of the
    keys, so the keys themselves are never shuffled.
    """
    me = F.struct(*order_by, *tie_break)
    keyed = df.withColumn("_k", fingerprint(keys))
    groups = keyed.groupBy("_k").agg(F.count(F.lit(1)).cast("long").alias("group_size"), F.min(me).alias("_first"))
    joined = join_small(keyed, materialize(groups.where("group_size > 1")), "_k")
    return joined.withColumns({
        "group_size": F.coalesce("group_size", F.lit(1).cast("long")), "is_member": F.col("group_size").isNotNull(),
        "is_surplus": F.coalesce(me != F.col("_first"), F.lit(False))}).drop("_k", "_first")


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Keep one row per `keys` (NULL equals NULL): the first by `order_by`, then by the other columns.

    Keys are compared and returned with -0.0 as 0.0, as grouping does. Rows are sorted by a fingerprint of the keys, two
    numbers, which is far cheaper than by dozens of texts. Each task first keeps its own first row per key, so no group is
    ever gathered whole.
    """
    others = [c for c in df.columns if c not in set(keys) and c not in set(order_by)]
    numbers = [c for c, kind in df.dtypes if c in set(keys) and kind in ("double", "float")]
    df = df.withColumns({c: F.when(F.col(c) == 0, F.lit(0).cast(df.schema[c].dataType)).otherwise(F.col(c)) for c in numbers})
    first = Window.partitionBy("_key_a", "_key_b").orderBy(*order_by, *others)
    keyed = df.withColumns({f"_key_{half}": fingerprint(keys)[half] for half in ("a", "b")})
    return keyed.withColumn("_place", F.row_number().over(first)).where("_place = 1").select(*df.columns)


# ---- imputation and repairs -------------------------------------------------------------------


def impute_group_median(df: DataFrame, col: str, by: Sequence[str], fallback: float = 0.0,
                        flag: str | None = None) -> DataFrame:
    """NULL -> exact median of the column's non-NULL values in the row's group, else `fallback`.

    Rows with a NULL group key belong to no group and take the fallback.
    """
    return impute_group_medians(df, [col], by, fallback, {col: flag} if flag else None)


def impute_group_medians(df: DataFrame, cols: Sequence[str], by: Sequence[str], fallback: float = 0.0,
                         flags: dict[str, str] | None = None, medians: DataFrame | None = None) -> DataFrame:
    """`impute_group_median` for several columns sharing a grouping: one statistics pass, one join.

    `medians` are those of `stored_medians`, if they are known already.
    """
    by = list(by)
    flags = flags or {}
    out = join_small(df, stored_medians(df, cols, by) if medians is None else medians, by)
    out = out.withColumns({f: F.col(c).isNull() for c, f in flags.items()})
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}"), F.lit(fallback)) for c in cols})
    return out.select(*df.columns, *[f for f in flags.values() if f not in df.columns])


def stored_medians(df: DataFrame, cols: Sequence[str], by: Sequence[str], least: float | None = None) -> DataFrame:
    """Exact median per group (`_med_<col>`) of each column's values, or of those of at least `least`; stored.

    Rows with a NULL group key belong to no group.
    """
    where = None if least is None else {c: F.col(c) >= least for c in cols}
    return materialize(group_medians(df.dropna(subset=list(by)), cols, by, where=where))


def fill_constant(df: DataFrame, values: dict) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def fill_from_template(df: DataFrame, col: str, prefix: str, source: str, flag: str | None = None) -> DataFrame:
    """NULL `col` -> prefix + source (NULL when the source is NULL); present values kept, even blank."""
    out = df
    if flag:
        out = out.withColumn(flag, F.col(col).isNull())
    return out.withColumn(col, F.coalesce(F.col(col), F.concat(F.lit(prefix), F.col(source))))


def impute_mode(df: DataFrame, cols: Sequence[str], flag: str | None = None) -> DataFrame:
    """NULL -> the column's most frequent non-NULL value over all rows (ties to the smallest)."""
    modes = None
    for c in cols:
        m = mode_per_group(df.withColumn("_all", F.lit(1)), ["_all"], c, f"_mode_{c}").drop("_all")
        m = m.agg(F.first(f"_mode_{c}").alias(f"_mode_{c}"))
        modes = m if modes is None else modes.crossJoin(m)
    out = df.crossJoin(F.broadcast(modes))
    if flag:
        out = out.withColumn(flag, sum((F.col(c).isNull().cast("int") for c in cols), F.lit(0)))
    return out.withColumns({c: F.coalesce(F.col(c), F.col(f"_mode_{c}")) for c in cols}).drop(
        *[f"_mode_{c}" for c in cols])


def repair_negatives_cols(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                          medians: DataFrame | None = None) -> DataFrame:
    """Negatives of several columns -> each column's group median of its non-negative values, else 0.

    All medians come from one statistics pass. Rows with a NULL group key take 0. `medians` are those of
    `stored_medians` with `least` 0, if they are known already.
    """
    by = list(by)
    if not by:
        qs = global_quantiles(df.select(*[F.when(F.col(c) >= 0, F.col(c)).alias(c) for c in cols]),
                              {c: [0.5] for c in cols})
        pass_df = df.withColumns({f"_med_{c}": F.lit(qs[c][1][0]).cast("double") for c in cols})
    else:
        pass_df = join_small(df, stored_medians(df, cols, by, 0) if medians is None else medians, by)
    out = pass_df.withColumns({c: F.when(F.col(c) < 0, F.coalesce(F.col(f"_med_{c}"), F.lit(0.0))).otherwise(F.col(c))
                               for c in cols})
    return out.select(*df.columns)


def repair_negatives(df: DataFrame, col: str, by: Sequence[str] = (), strategy: str = "median",
                     flag: str | None = None) -> DataFrame:
    """Negative -> median of the group's non-negative values (else 0), or 0 / NULL by strategy.

    With no groups the overall median is used. Rows with a NULL group key take 0.
    """
    neg = F.col(col) < 0
    if strategy == "median":
        by = list(by)
        nonneg = df.where(F.col(col) >= 0)
        if by:
            med = exact_quantiles(nonneg.dropna(subset=by), col, [0.5], by, names=["_med"]).drop("n")
            out = join_small(df, materialize(med), by)
        else:
            q = global_quantiles(nonneg, {col: [0.5]})[col][1][0]
            out = df.withColumn("_med", F.lit(q).cast("double"))
        repl = F.coalesce(F.col("_med"), F.lit(0.0))
    else:
        out = df.withColumn("_med", F.lit(None).cast("double"))
        repl = F.lit(0.0) if strategy == "zero" else F.lit(None).cast("double")
    if flag:
        out = out.withColumn(flag, F.coalesce(neg, F.lit(False)))
    out = out.withColumn(col, F.when(neg, repl).otherwise(F.col(col)))
    return out.select(*df.columns, *([flag] if flag and flag not in df.columns else []))


def repair_floor(df: DataFrame, col: str, floor: str, flag: str | None = None) -> DataFrame:
    """Raise `col` to `floor` where col < floor and floor > 0."""
    cond = F.coalesce((F.col(col) < F.col(floor)) & (F.col(floor) > 0), F.lit(False))
    out = df.withColumn(flag, cond) if flag else df
    return out.withColumn(col, F.when(cond, F.col(floor)).otherwise(F.col(col)))


def repair_domain(df: DataFrame, col: str, allowed: Sequence[str], replacement: str | None = None,
                  normalize: bool = True, flag: str | None = None) -> DataFrame:
    """Trim/upper-case, then any value outside `allowed` (NULL included) -> replacement.

    With no replacement, the mode of the valid values is used.
    """
    from tambo.functions.columns import normalize_text
    v = normalize_text(col) if normalize else F.col(col)
    if replacement is None:
        valid = df.select(v.alias("_x")).where(F.col("_x").isin(list(allowed)))
        mode = mode_per_group(valid.withColumn("_all", F.lit(1)), ["_all"], "_x", "_rep").agg(
            F.first("_rep").alias("_rep"))
        out = df.crossJoin(F.broadcast(mode))
        rep = F.col("_rep")
    else:
        out = df.withColumn("_rep", F.lit(replacement))
        rep = F.col("_rep")
    fixed = F.when(v.isin(list(allowed)), v).otherwise(rep)
    if flag:
        out = out.withColumn(flag, ~F.coalesce(fixed == F.col(col), F.lit(False)))
    return out.withColumn(col, fixed).drop("_rep")


def repair_key(df: DataFrame, col: str, parts: Sequence[str], widths: Sequence[int], width: int,
               pattern: str, always: bool = True, flag: str | None = None) -> DataFrame:
    """Rebuild a code from its parts when it is NULL, malformed, or (with `always`) disagrees.

    The code is normalized to `width` first; the parts are normalized and joined.
    """
    code = normalize_code(col, width)
    rebuilt = compose_key(parts, widths)
    bad = code.isNull() | ~F.coalesce(full_match(code, pattern), F.lit(False))
    if always:
        bad = bad | F.coalesce(code != rebuilt, F.lit(False))
    use = bad & rebuilt.isNotNull()
    out = df.withColumn(flag, use) if flag else df
    return out.withColumn(col, F.when(use, rebuilt).otherwise(code))


def sync_columns(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Overwrite each twin from its master."""
    return df.withColumns({twin: F.col(master) for master, twin in pairs})


def twin_mismatch(master: str, twin: str) -> Column:
    """Twin differs from master, or exactly one of them is NULL."""
    return ~F.col(master).eqNullSafe(F.col(twin))


# ---- outliers -------------------------------------------------------------------------------------


def iqr_fences(df: DataFrame, cols: Sequence[str], k: float) -> dict[str, float | None]:
    """Upper fence q3 + k * (q3 - q1) per column, exact quartiles, one batched pass."""
    qs = global_quantiles(df, {c: [0.25, 0.75] for c in cols})
    out = {}
    for c in cols:
        q1, q3 = qs[c][1]
        out[c] = None if q1 is None else q3 + k * (q3 - q1)
    return out


def outliers_iqr_flag(df: DataFrame, cols: Sequence[str], k: float, prefix: str = "OUTLIER_",
                      fences: dict[str, float | None] | None = None) -> DataFrame:
    """Add 0/1 `OUTLIER_<col>`: 1 when the value is above its upper fence (NULL gives 0).

    `fences` are those of `iqr_fences`, if they are known already.
    """
    fences = iqr_fences(df, cols, k) if fences is None else fences
    return df.withColumns({
        f"{prefix}{c}": (F.coalesce(F.col(c) > F.lit(fences[c]), F.lit(False)) if fences[c] is not None
                         else F.lit(False)).cast("int") for c in cols})


def outliers_iqr_by_group(df: DataFrame, cols: Sequence[str], by: Sequence[str], k: float) -> DataFrame:
    """Add the upper fence q3 + k * (q3 - q1) of the row's own group, `LIMITE_<col>`, and 0/1 `OUTLIER_<col>`.

    Quartiles are exact. Rows with a NULL group key belong to no group and have no limit; without a limit, or without a
    value, the flag is 0.
    """
    by = list(by)
    quartiles = group_quantiles(df.dropna(subset=by), {c: [0.25, 0.75] for c in cols}, by)
    limits = quartiles.select(*by, *[(F.col(f"{c}_q1") + k * (F.col(f"{c}_q1") - F.col(f"{c}_q0"))).alias(f"LIMITE_{c}")
                                     for c in cols])
    return join_small(df, materialize(limits), by).withColumns({
        f"OUTLIER_{c}": F.coalesce(F.col(c) > F.col(f"LIMITE_{c}"), F.lit(False)).cast("int") for c in cols})


def outliers_iqr_drop(df: DataFrame, cols: Sequence[str], k: float,
                      known: dict[str, float | None] | None = None) -> tuple[DataFrame, list[tuple[str, float]]]:
    """Drop rows above each column's upper fence, column by column, recomputing on survivors.

    Returns the survivors and the fence used per column (in order). `known` holds fences that need no computing.
    """
    fences = []
    out = df
    for c in cols:
        fence = known[c] if known and c in known else iqr_fences(out, [c], k)[c]
        fences.append((c, fence))
        if fence is not None:
            out = out.where(~F.coalesce(F.col(c) > F.lit(fence), F.lit(False)))
    return out, fences


def outliers_zscore(df: DataFrame, col: str, by: Sequence[str], threshold: float = 3.0) -> DataFrame:
    """Add z = (value - group mean) / group sample deviation and is_outlier = |z| > threshold."""
    by = list(by)
    stats = df.dropna(subset=by).groupBy(*by).agg(F.avg(col).alias("_mean"), F.stddev_samp(col).alias("_sd"))
    out = join_small(df, materialize(stats), by)
    z = F.when((F.col("_sd").isNotNull()) & (F.col("_sd") != 0), (F.col(col) - F.col("_mean")) / F.col("_sd"))
    return out.withColumn("z", z).withColumn("is_outlier", F.coalesce(F.abs(F.col("z")) > threshold, F.lit(False))
                                             ).select(*df.columns, "z", "is_outlier")

