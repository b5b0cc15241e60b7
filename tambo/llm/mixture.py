"""Mix sources to target weights that change over training time.

Each source has a schedule of weights: (time, weight) points from time 0 to 1, straight between them. Its integral
is the source's share of the words. A document's place in its source's running total of words is turned back through
the integrated schedule into a training position, so that at any time the sources are drawn at their weights of then.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambo.llm.common import WORD, running_total, staged
from tambo.operators.joins import join_small

Schedule = Sequence[tuple[float, float]]

#: Integrals 5, 2 and 1: the first kind of source fades, the second grows, the third is steady.
FADE_GROW_STEADY: tuple[Schedule, ...] = (((0.0, 6.0), (1.0, 4.0)), ((0.0, 1.0), (1.0, 3.0)), ((0.0, 1.0), (1.0, 1.0)))


def integral(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]))


def time_of_share(share: Column, schedule: Schedule) -> Column:
    """The time by which `share` (0 to 1) of a schedule's integral has passed."""
    total, passed, out = integral(schedule), 0.0, None
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        area = (t1 - t0) * (w0 + w1) / 2
        slope = (w1 - w0) / (t1 - t0)
        left = F.greatest(share * total - passed, F.lit(0.0))
        # Solve w0 * x + slope * x^2 / 2 = left, in the form that also holds for slope 0.
        root = F.sqrt(F.greatest(F.lit(w0 * w0) + 2 * slope * left, F.lit(0.0)))
        time = F.least(F.lit(t0) + F.when(left > 0, 2 * left / (w0 + root)).otherwise(0.0), F.lit(t1))
        passed += area
        out = F.when(share * total <= passed, time) if out is None else out.when(share * total <= passed, time)
    return out.otherwise(F.lit(float(schedule[-1][0])))


def source_targets(sizes: DataFrame, schedules: Sequence[Schedule], most: int) -> DataFrame:
    """Per source its number, size, schedule and target words; the targets add up to all words.

    Sources in code-point order, NULL last, take the schedules in turn. A target stops at `most` times its source's
    size and the excess goes to the others by weight: with the sources in order of size over weight, the level at
    which the remaining ones are filled follows from running sums. This table has one row per source (a million
    sources are some 50 MB), and so it may pass through one task.
    """
    weights = F.array(*[F.lit(float(integral(s))) for s in schedules])
    numbered = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
                .withColumn("source_no", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1)
                .withColumn("schedule", F.pmod("source_no", F.lit(len(schedules))))
                .withColumn("weight", F.element_at(weights, F.col("schedule").cast("int") + 1))
                .withColumn("most", F.col("source_size") * F.lit(float(most))))
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every)
             - F.coalesce(F.sum("most").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / F.sum(
        "weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    filled = numbered.withColumn("level", level).withColumn(
        "level", F.min(F.when(F.col("level") * F.col("weight") <= F.col("most"), F.struct(
            F.col("most") / F.col("weight"), "source_no", "level"))).over(every)["level"])
    return filled.select("source", "source_no", "schedule", "source_size", F.coalesce(
        F.least(F.col("most"), F.col("level") * F.col("weight")), F.col("most")).alias("target"))


def mix_sources(docs: DataFrame, schedules: Sequence[Schedule] = FADE_GROW_STEADY, most: int = 3) -> DataFrame:
    """How often each document is trained on, and at which positions (0 to 1) of the training.

    `docs` has doc_id, text and source; other columns are ignored. Returns doc_id, size (words), source_size, target
    (words wanted from its source), taken (size times the copies drawn) and positions, in order of first position.
    A source is read round and round in a fixed shuffled order until its target is met; a copy counts if its middle
    lies before the target, so no document is drawn more than `most` times.

    NULL text has size 0. NULL sources form one source. Repeated rows are documents of their own. A source without
    words has target 0 and is not drawn. An empty table gives an empty result.
    """
    sizes = staged(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
                               .cast("long").alias("size")))
    targets = staged(source_targets(sizes, schedules, most))
    known = targets.withColumn("source_key", F.struct("source")).drop("source")
    placed = join_small(sizes.withColumn("source_key", F.struct("source")).drop("source"), known, "source_key")
    placed = running_total(staged(placed.drop("source_key")), "source_no", "size", ["doc_id"], "before")
    middle = F.col("before") + F.col("size") / 2
    copies = F.when(F.col("source_size") > 0, F.greatest(F.ceil(
        (F.col("target") - middle) / F.col("source_size")), F.lit(0))).otherwise(F.lit(0)).cast("int")

    def position(copy: Column) -> Column:
        share = (middle + copy * F.col("source_size")) / F.col("target")
        out = F.when(F.col("schedule") == 0, time_of_share(share, schedules[0]))
        for i, schedule in enumerate(schedules[1:], 1):
            out = out.when(F.col("schedule") == i, time_of_share(share, schedule))
        return out

    return (placed.withColumn("copies", copies)
            .withColumn("positions", F.when(F.col("copies") > 0, F.transform(
                F.sequence(F.lit(0), F.col("copies") - 1), position)).otherwise(F.array().cast("array<double>")))
            .select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
                    "positions")
            .orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id"))


def mixture(spark: SparkSession, tables: str) -> DataFrame:
    """Words that each document contributes to a mix of all sources, weighted 5, 2, 1 in turn."""
    return mix_sources(spark.read.parquet(f"{tables}/documents.parquet"))
