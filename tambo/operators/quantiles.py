"""Exact quantiles that never gather a whole column or group into one task.

Spark's `percentile` aggregate is exact but merges a map of every distinct value of a group in a single task, which does
not survive a hot group holding a third of a 100 TB table. Here aggregates of counts narrow down where a wanted order
statistic lies.

*Grouped quantiles* (`group_quantiles`) count each group's values by buckets that keep their order, with the least and the
greatest value of each bucket. The counts tell in which bucket a wanted rank falls. If it isn't the bucket's least or
greatest value, the next round divides that bucket alone, for all groups at once. A small group is settled in the first
round; a hot one takes a few, and no task ever holds more than its counts.

*Whole-table quantiles* (`global_quantiles`) take sketch values near the wanted ranks and the row counts at and between
them. These are a few numbers, so they go through Spark's driver, and only the (value, count) pairs of the short stretches
that hold a wanted rank are fetched.

Results interpolate linearly between the order statistics at position p * (n - 1), as pandas and `percentile` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.operators.joins import join_small
from tambo.sources.io import materialize

#: Buckets that a round divides a stretch of values into.
BUCKETS = 1024


def _coarse(v: Column) -> Column:
    """A whole number that never falls as `v` rises; each power of two has 256 of them."""
    return (F.signum(v) * F.floor(F.least(F.log2(1 + F.abs(v)), F.lit(1100.0)) * 256)).cast("long")


def group_quantiles(df: DataFrame, spec: dict[str, Sequence[float]], by: Sequence[str]) -> DataFrame:
    """Exact quantiles of several columns per group of `by`, all computed together.

    `spec` names each column's probabilities. Returns the group columns and, for each column, n_<column> (its number of
    values) and <column>_q0, <column>_q1, ...; both are NULL where a group has no value of that column. NULL and NaN are no
    values. Groups without any value are left out; NULL group keys form a group of their own.
    """
    by, columns = list(by), list(spec)
    values = df.select(*by, F.posexplode(F.array(*[F.col(c).cast("double") for c in columns])).alias("_i", "_v")).where(
        "_v IS NOT NULL AND NOT isnan(_v)")
    key = [*by, "_i"]
    counted = [F.count(F.lit(1)).alias("_n"), F.min("_v").alias("_least"), F.max("_v").alias("_most")]

    def ranks(probs: Sequence[float]) -> Column:
        """The two order statistics around each quantile, counted from 0."""
        at = [F.lit(float(p)) * (F.col("_total") - 1) for p in probs]
        return F.array_distinct(F.flatten(F.array(*[F.array(F.floor(a), F.ceil(a)) for a in at])))

    def located(buckets: DataFrame, part: list[str]) -> DataFrame:
        """Keep the buckets that hold wanted ranks; `_start` becomes the number of smaller values."""
        before = Window.partitionBy(*part).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
        placed = buckets.withColumn("_start", F.col("_start") + F.coalesce(F.sum("_n").over(before), F.lit(0)))
        inside = F.filter("_wanted", lambda r: (r >= F.col("_start")) & (r < F.col("_start") + F.col("_n")))
        return materialize(placed.withColumn("_wanted", inside).where(F.size("_wanted") > 0).select(
            *key, "_total", "_start", "_n", "_least", "_most", "_wanted"))

    first = values.groupBy(*key, _coarse(F.col("_v")).alias("_bucket")).agg(*counted).withColumn(
        "_total", F.sum("_n").over(Window.partitionBy(*key)))
    each = F.lit(None).cast("array<bigint>")
    for i, c in enumerate(columns):
        each = F.when(F.col("_i") == i, ranks(spec[c])).otherwise(each)
    spans = located(first.withColumns({"_wanted": each, "_start": F.lit(0).cast("long")}), key)
    found = []
    while True:
        at_least, at_most = (lambda r: r == F.col("_start")), (lambda r: r == F.col("_start") + F.col("_n") - 1)
        one = F.col("_least") == F.col("_most")
        found.append(spans.select(*key, "_total", F.explode(F.filter("_wanted", lambda r: one | at_least(r) | at_most(r))).alias(
            "_rank"), "_start", "_least", "_most").select(
            *key, "_total", "_rank", F.when(F.col("_rank") == F.col("_start"), F.col("_least")).otherwise(F.col("_most")).alias("_v")))
        left = spans.withColumn("_wanted", F.filter("_wanted", lambda r: ~(one | at_least(r) | at_most(r)))).where(
            F.size("_wanted") > 0)
        if left.isEmpty():
            break
        left = left.select(*[F.col(k).alias(f"_of_{k}") for k in key], "_total", "_start", "_least", "_most", "_wanted")
        same = F.col("_v").between(F.col("_least"), F.col("_most"))
        for k in key:
            same = same & values[k].eqNullSafe(left[f"_of_{k}"])
        share = (F.col("_v") / 2 - F.col("_least") / 2) / (F.col("_most") / 2 - F.col("_least") / 2)
        finer = F.when(F.col("_v") == F.col("_most"), BUCKETS).otherwise(F.floor(share * (BUCKETS - 1)))
        inner = join_small(values, left, same, "inner").groupBy(*key, "_total", "_start", "_wanted", finer.alias("_bucket"))
        spans = located(inner.agg(*counted), [*key, "_start"])
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    # At most two order statistics for each probability.
    known = every.groupBy(*key, "_total").agg(F.map_from_entries(F.collect_set(F.struct("_rank", "_v"))).alias("_at"))
    out = []
    for i, c in enumerate(columns):
        own = F.col("_i") == i
        out.append(F.max(F.when(own, F.col("_total"))).alias(f"n_{c}"))
        for j, p in enumerate(spec[c]):
            place = F.lit(float(p)) * (F.col("_total") - 1)
            low, high = (F.try_element_at("_at", f(place)) for f in (F.floor, F.ceil))
            out.append(F.max(F.when(own, low + (place - F.floor(place)) * (high - low))).alias(f"{c}_q{j}"))
    return known.groupBy(*by).agg(*out)


def exact_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                    names: Sequence[str] | None = None) -> DataFrame:
    """Exact linearly interpolated quantiles of `value` per group of `by`.

    Returns one row per group that has at least one value, with the group columns, `n` (number of values) and one double
    column per probability (named by `names`, default q0, q1, ...). Without groups the result always has one row (NULL
    quantiles and n = 0 on empty input).
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    vals = df.select(*by, F.col(value).cast("double").alias("_value"))
    if not by:
        return _global_quantiles(vals.withColumnRenamed("_value", "_v"), probs, names)
    return group_quantiles(vals, {"_value": probs}, by).select(
        *by, F.col("n__value").alias("n"), *[F.col(f"_value_q{i}").alias(name) for i, name in enumerate(names)])


def approx_quantiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                     accuracy: int = 10000, names: Sequence[str] | None = None) -> DataFrame:
    """Sketch quantiles (rank error about n / accuracy) plus the exact count, per group."""
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col(value).cast("double")
    agg = df.groupBy(*by).agg(F.count(v).alias("n"),
                              F.percentile_approx(v, list(probs), accuracy).alias("_qs"))
    return agg.select(*by, "n", *[F.col("_qs")[i].alias(nm) for i, nm in enumerate(names)])


# ---- global quantiles: bounded summaries through the driver -------------------------------

MAX_COLLECT = 200_000


def _between(v: Column, lo: float | None, hi: float | None) -> Column:
    """Whether `v` lies strictly between two bounds; None stands for no bound."""
    inside = v.isNotNull()
    if lo is not None:
        inside = inside & (v > F.lit(lo))
    return inside if hi is None else inside & (v < F.lit(hi))


def _select_ranks(df: DataFrame, tasks: list[tuple], accuracy: int) -> dict:
    """Exact order statistics of several columns: {(column, rank): value}.

    A task is (column, lo, hi, skipped, n, ranks): the 0-based ranks wanted of a column whose values strictly between
    `lo` and `hi` number `n` and come after `skipped` smaller ones. Each round takes sketch values near the wanted
    ranks, then counts the rows equal to each and between them. A rank that falls on a sketch value is found, however
    many rows repeat it. One that falls between two is looked up among the (value, count) pairs there, or the next
    round narrows a stretch with more than `MAX_COLLECT` rows. Every round leaves out the values it has counted.
    """
    found: dict = {}
    while tasks:
        d = 2.0 / accuracy
        sketches = df.agg(*[F.percentile_approx(
            F.when(_between(F.col(c).cast("double"), lo, hi), F.col(c).cast("double")),
            sorted({min(1.0, max(0.0, (r - skipped) / max(n - 1, 1) + e)) for r in ranks for e in (-d, d)}), accuracy)
            for c, lo, hi, skipped, n, ranks in tasks]).first()
        cuts = [sorted(set(values)) for values in sketches]
        counted = iter(df.agg(*[count for (c, lo, hi, *_), cs in zip(tasks, cuts) for low, cut in zip([lo, *cs], cs)
                                for count in (F.count_if(_between(F.col(c).cast("double"), low, cut)),
                                              F.count_if(F.col(c).cast("double") == F.lit(cut)))]).first())
        fetched, refined = [], []
        for (c, lo, hi, skipped, n, ranks), cs in zip(tasks, cuts):
            start, end = skipped, skipped + n
            for low, cut in zip([lo, *cs], [*cs, hi]):
                last = cut is hi
                inside = end - start if last else next(counted)
                wanted = [r for r in ranks if start <= r < start + inside]
                if wanted:
                    (fetched if inside <= MAX_COLLECT else refined).append((c, low, cut, start, inside, wanted))
                start += inside
                if not last:
                    equal = next(counted)
                    found.update({(c, r): cut for r in ranks if start <= r < start + equal})
                    start += equal
        if fetched:
            pairs = df.select(F.explode(F.array(*[
                F.when(_between(F.col(c).cast("double"), lo, hi), F.struct(F.lit(i).alias("i"), F.col(c).cast("double").alias("v")))
                for i, (c, lo, hi, *_) in enumerate(fetched)])).alias("s")).where("s IS NOT NULL").groupBy("s").count().collect()
            for i, (c, _, _, start, _, wanted) in enumerate(fetched):
                for value, count in sorted((r["s"]["v"], r["count"]) for r in pairs if r["s"]["i"] == i):
                    found.update({(c, r): value for r in wanted if start <= r < start + count})
                    start += count
        tasks = refined
    return found


def global_quantiles(df: DataFrame, spec: dict[str, Sequence[float]], accuracy: int = 10000) -> dict[str, tuple[int, list]]:
    """Exact quantiles of several columns over the whole table, computed together.

    Returns {column: (n, [quantile per probability])}, NULL quantiles when n = 0. They interpolate linearly between the
    order statistics around p * (n - 1), which `_select_ranks` finds the same way at every size.
    """
    counts = dict(zip(spec, df.agg(*[F.count(F.col(c).cast("double")) for c in spec]).first()))

    def around(p: float, n: int) -> tuple[int, int, float]:
        position = p * (n - 1)
        low = int(position)
        return low, min(low + 1, n - 1) if position > low else low, position - low

    tasks = [(c, None, None, 0, counts[c], sorted({r for p in probs for r in around(p, counts[c])[:2]}))
             for c, probs in spec.items() if counts[c] and probs]
    found = _select_ranks(df, tasks, accuracy)
    out = {}
    for c, probs in spec.items():
        quantiles = []
        for p in probs:
            if not counts[c]:
                quantiles.append(None)
                continue
            low, high, share = around(p, counts[c])
            quantiles.append(found[c, low] + share * (found[c, high] - found[c, low]))
        out[c] = (counts[c], quantiles)
    return out


def _global_quantiles(vals: DataFrame, probs, names) -> DataFrame:
    n, qs = global_quantiles(vals, {"_v": list(probs)})["_v"]
    schema = "n long, " + ", ".join(f"`{nm}` double" for nm in names)
    return vals.sparkSession.createDataFrame([(n, *qs)], schema)


def group_medians(df: DataFrame, cols: Sequence[str], by: Sequence[str],
                  where: dict[str, Column] | None = None) -> DataFrame:
    """Exact median of several columns per group.

    `where` optionally restricts the values of a column (e.g. non-negative ones).
    Returns the group columns and `_med_<col>` per column; groups are those with a value.
    """
    where = where or {}
    kept = df.select(*by, *[(F.when(where[c], F.col(c)) if c in where else F.col(c)).alias(c) for c in cols])
    return group_quantiles(kept, {c: [0.5] for c in cols}, by).select(*by, *[F.col(f"{c}_q0").alias(f"_med_{c}") for c in cols])
