"""Quality rules and the checks that build them.

A `Rule` names a violation: a dimension, a severity and a Boolean `Column` that
is true for an offending row and never NULL. `evaluate_rules` counts every rule
of a table in one aggregate, so twenty rules cost one scan, not twenty.
Grouped checks (duplicates, code/name conflicts) need their own shuffle and are
unioned onto the findings.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tambo.functions.columns import col_of, fingerprint, full_match, is_blank, pct

# The eight quality dimensions, in their reporting order.
DIMENSIONS = [
    "completitud", "exactitud", "consistencia", "integridad",
    "razonabilidad", "oportunidad", "unicidad", "validez",
]
# English names used in finding rows, in the same order.
DIMENSION_NAMES = dict(zip(DIMENSIONS, [
    "completeness", "accuracy", "consistency", "integrity",
    "reasonableness", "timeliness", "uniqueness", "validity",
]))


@dataclass(frozen=True)
class Rule:
    name: str
    dimension: str
    predicate: Column
    severity: str = "MEDIA"
    unit: str = "rows"
    scored: bool = True
    description: str = ""


def violation(cond: Column, on_null: bool = False) -> Column:
    """Make a predicate never NULL: a NULL outcome counts as `on_null`."""
    return F.coalesce(cond, F.lit(on_null))


# ---- row checks -------------------------------------------------------------------------

def check_required(cols: Sequence[str], blank: bool = False) -> Column:
    """Any listed column is NULL (or, with `blank`, empty / white space)."""
    conds = [is_blank(c) if blank else F.col(c).isNull() for c in cols]
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def check_range(c: str | Column, lo=None, hi=None, on_null: bool = False) -> Column:
    x = col_of(c)
    cond = F.lit(False)
    if lo is not None:
        cond = cond | (x < lo)
    if hi is not None:
        cond = cond | (x > hi)
    return violation(cond, on_null)


def check_domain(c: str | Column, allowed: Sequence, on_null: bool = True) -> Column:
    return violation(~col_of(c).isin(list(allowed)), on_null)


def check_pattern(c: str | Column, pattern: str, on_null: bool = True) -> Column:
    return violation(~full_match(c, pattern), on_null)


def check_parseable(c: str | Column, parsed: Column) -> Column:
    """Text that does not parse; a missing one fails too."""
    return is_blank(c) | parsed.isNull()


def check_compare(left: str | Column, op: str, right: str | Column, when: Column | None = None) -> Column:
    l, r = col_of(left), col_of(right)
    cond = {"<": l < r, "<=": l <= r, ">": l > r, ">=": l >= r, "!=": l != r}[op]
    if when is not None:
        cond = cond & when
    return violation(cond, False)


def check_derived(c: str | Column, expected: Column) -> Column:
    """Column differs from its expected value; NULL on either side fails."""
    return violation(col_of(c) != expected, True)


def check_implies(condition: Column, requirement: Column) -> Column:
    return violation(condition & ~requirement, False)


def check_any_negative(cols: Sequence[str]) -> Column:
    return violation(F.exists(F.array(*[F.col(c).cast("double") for c in cols]), lambda x: x < 0), False)


def check_sum_parts(total: str, parts: Sequence[str], tol: float = 0.01) -> Column:
    """|total - sum(parts)| > tol, reading NULL as 0."""
    s = sum((F.coalesce(F.col(p), F.lit(0.0)) for p in parts), F.lit(0.0))
    return F.abs(F.coalesce(F.col(total), F.lit(0.0)) - s) > tol


# ---- evaluation -------------------------------------------------------------------------

def evaluate_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One finding row per rule: dimension, rule, affected, total, percentage, severity, unit, scored.

    All rules are counted in a single aggregate over `df`.
    """
    # Flags are projected first so that rules may use window counts (repeated keys).
    flags = df.select(*[r.predicate.alias(f"_r{i}") for i, r in enumerate(rules)])
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count_if(F.col(f"_r{i}")).alias(f"_r{i}") for i in range(len(rules))]
    counts = flags.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(DIMENSION_NAMES.get(r.dimension, r.dimension)).alias("dimension"),
            F.lit(r.name).alias("rule"),
            F.col(f"_r{i}").cast("long").alias("affected"),
            F.lit(r.severity).alias("severity"),
            F.lit(r.unit).alias("unit"),
            F.lit(r.scored).alias("scored"),
        ) for i, r in enumerate(rules)
    ])
    return counts.select(F.col("_total").alias("total"), F.inline(rows)).select(
        "dimension", "rule", "affected", F.col("total").cast("long").alias("total"),
        pct("affected", "total").alias("percentage"), "severity", "unit", "scored")


def broken_rules(rules: Sequence[Rule]) -> Column:
    """The names of the rules that a row breaks, in alphabetical order; empty for a clean row. All in one pass."""
    return F.array_compact(F.array(*[F.when(r.predicate, F.lit(r.name)) for r in sorted(rules, key=lambda r: r.name)]))


#: Rows that a task groups at a time, about, before equal rows of all tasks meet.
GROUPED_TOGETHER = 500_000


def duplicate_groups(df: DataFrame, keys: Sequence[str], rule: str, dropna: bool = False) -> DataFrame:
    """Rows in repeated groups of `keys` (NULL equals NULL) and the surplus a dedup removes.

    One row: rule, member_rows, surplus_rows, total, percentage. Groups are told apart by
    a fingerprint of the keys, so a task holds two numbers a group, however wide the keys
    are. Rows are dealt out, about `GROUPED_TOGETHER` to a task, so its memory doesn't grow
    with the table. Hot groups collapse before they meet in one task. The total is the sum of the group sizes (with `dropna`, rows with a NULL key are
    counted in the total but form no group).
    """
    has_null = F.lit(False)
    for k in keys if dropna else ():
        has_null = has_null | F.col(k).isNull()
    keyed = df.select(F.when(~has_null, fingerprint(keys)).alias("_k"), has_null.alias("_skip")).select("_k.*", "_skip")
    group, tasks = ["a", "b", "_skip"], -(-df.count() // GROUPED_TOGETHER)
    if tasks > 1:
        # First within the part of the input that the rows come from, so that a hot group is counted by many tasks.
        dealt = keyed.withColumn("_part", F.spark_partition_id()).repartition(tasks, "a", "b", "_part")
        counted = dealt.groupBy(*group, "_part").agg(F.count(F.lit(1)).alias("_c"))
        groups = counted.repartition(tasks, "a", "b").groupBy(*group).agg(F.sum("_c").alias("_c"))
    else:
        groups = keyed.groupBy(*group).agg(F.count(F.lit(1)).alias("_c"))
    grouped = F.col("_c") > 1
    if dropna:
        grouped = grouped & ~F.col("_skip")
    found = groups.agg(
        F.coalesce(F.sum(F.when(grouped, F.col("_c"))), F.lit(0)).cast("long").alias("member_rows"),
        F.coalesce(F.sum(F.when(grouped, F.col("_c") - 1)), F.lit(0)).cast("long").alias("surplus_rows"),
        F.coalesce(F.sum("_c"), F.lit(0)).cast("long").alias("total"),
    )
    return found.select(F.lit(rule).alias("rule"), "member_rows", "surplus_rows", "total",
                        pct("member_rows", "total").alias("percentage"))


def code_name_conflicts(df: DataFrame, code: str, name: str) -> DataFrame:
    """Codes (non-NULL) carrying two or more distinct non-NULL names, exact text.

    Returns code, n_names, names (sorted), n_rows.
    """
    pairs = df.where(F.col(code).isNotNull()).groupBy(code, name).agg(F.count(F.lit(1)).alias("_c"))
    per_code = pairs.groupBy(code).agg(
        F.count(name).alias("n_names"),
        F.sort_array(F.collect_list(name)).alias("names"),
        F.sum("_c").cast("long").alias("n_rows"),
    )
    return per_code.where(F.col("n_names") >= 2).select(
        F.col(code).alias("code"), F.col("n_names").cast("int").alias("n_names"), "names", "n_rows")


def check_dependency(df: DataFrame, key: str, dependent: str) -> DataFrame:
    """Keys with more than one distinct dependent value (counts keys, not rows)."""
    return code_name_conflicts(df, key, dependent)


def check_percentile(df: DataFrame, col: str, p: float = 0.99) -> Column:
    """Value strictly above the column's own exact p-quantile (the threshold is computed now)."""
    from tambo.operators.quantiles import global_quantiles
    q = global_quantiles(df, {col: [p]})[col][1][0]
    return violation(F.col(col) > F.lit(q), False) if q is not None else F.lit(False)


def check_date_window(ts: str | Column, from_year: str | Column, to_year: str | Column) -> Column:
    """Timestamp outside 1 January of `from_year` to 31 December of `to_year` at 00:00; NULL passes."""
    from tambo.functions.columns import date_from_parts
    t = col_of(ts)
    lo = date_from_parts(from_year, F.lit(1), 1).cast("timestamp_ntz")
    hi = date_from_parts(to_year, F.lit(12), 31).cast("timestamp_ntz")
    return violation((t < lo) | (t > hi), False)


def check_date_order(earlier: str | Column, later: str | Column) -> Column:
    """`later` is present and precedes `earlier`."""
    return violation(col_of(later) < col_of(earlier), False)


def verify_clean(df: DataFrame, rules: Sequence[Rule], key: Sequence[str]) -> DataFrame:
    """Check a cleaned table: check_name, affected, total and passed for each rule, and `key_surplus`.

    That counts the rows beyond the first of each `key` (NULL equals NULL). All rules are counted in one aggregate.
    """
    surplus = duplicate_groups(df, key, "key_surplus").select("rule", F.col("surplus_rows").alias("affected"), "total")
    found = evaluate_rules(df, rules).select("rule", "affected", "total").unionByName(surplus)
    return found.select(F.col("rule").alias("check_name"), "affected", "total", (F.col("affected") == 0).alias("passed"))
