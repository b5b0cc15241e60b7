"""Helpers that the corpus operators share: staged tables, running totals over hot groups, hashed words."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambo.sources.io import work_root

#: Characters that part words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that a running total orders in one go; a group with more rows is split into buckets of about this many.
ROWS_PER_BUCKET = 2_000

#: Cells of the table that orders tokens by how common they are. Its size is fixed, so it can be sent to every task.
RARITY_CELLS = 1 << 18


def staged(df: DataFrame) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and go on from there.

    A lost executor then costs a re-read, and Spark removes the files once the table is no longer used.
    """
    work_root(df.sparkSession)
    return df.checkpoint()


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within this block Spark deletes the shuffle files of each job at its end, not when memory is next cleaned.

    For work in several stored steps over tables much larger than memory. Spark releases without the setting ignore it.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


@contextmanager
def rows_at_a_time(spark: SparkSession, most: int) -> Iterator[None]:
    """Within this block Spark hands Python tasks at most `most` rows at once, so whole texts take little memory."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(most))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def rejoin(rows: DataFrame, groups: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join figures of groups (one row per key) back to their rows, also when one key holds a third of the rows.

    An aggregate is already dealt out by its key, and Spark splits a hot key only where both sides are dealt out
    for the join itself. Comparing the keys as a struct makes it deal out both. NULL keys meet as equals.
    """
    named = groups.select(*[F.col(k).alias(f"_group_{k}") for k in keys],
                          *[c for c in groups.columns if c not in keys])
    same = F.struct(*[F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]) == F.struct(
        *[F.col(f"_group_{k}").alias(f"k{i}") for i, k in enumerate(keys)])
    return rows.join(named, same, how).drop(*[f"_group_{k}" for k in keys])


def running_total(df: DataFrame, group: str, value: str, order: Sequence[str], name: str) -> DataFrame:
    """Add `name`: the sum of `value` over the rows of the same group that come earlier in a fixed shuffled order.

    The order is that of a hash of the `order` columns, so repeated runs agree. A group is split into hash buckets
    of some thousand rows; a bucket's start is the sum of the buckets before it. No task sorts a whole group.
    `df` is read three times, so pass a staged table. Groups may not be NULL.
    """
    buckets = max(1, -(-df.count() // ROWS_PER_BUCKET))
    hashed = df.withColumn("_hash", F.xxhash64(*order)).withColumn("_bucket", F.pmod("_hash", F.lit(buckets)))
    earlier = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = hashed.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum")).select(
        group, "_bucket", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start"))
    within = Window.partitionBy(group, "_bucket").orderBy("_hash", *order, value).rowsBetween(
        Window.unboundedPreceding, -1)
    return (hashed.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
            .join(starts, [group, "_bucket"])
            .withColumn(name, F.col("_start") + F.col("_within"))
            .drop("_hash", "_bucket", "_within", "_start"))


def mixed(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that close inputs give unrelated outputs (the splitmix64 finaliser)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint64)
_LOWER[65:91] += np.uint64(32)
_PIECE = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1


def _powers(base: int, n: int) -> np.ndarray:
    p = np.full(n, np.uint64(base))
    p[0] = 1
    return np.multiply.accumulate(p)


_POW = _powers(_BASE, _PIECE + 1)
_INV = _powers(pow(_BASE, -1, 1 << 64), _PIECE + 1)


def word_hashes(text: bytes, parts: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of each word of a UTF-8 text, A-Z read as a-z, and where it begins.

    `parts` marks the bytes that part words, ASCII white space if not given. Works on pieces of a megabyte that end
    between words, so memory stays near the size of the text.
    """
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    start = 0
    while start < len(text):
        raw = np.frombuffer(text, dtype=np.uint8, count=min(len(text) - start, _PIECE), offset=start)
        space = parts[raw]
        if start + len(raw) < len(text):
            gaps = np.flatnonzero(space)
            if not len(gaps):  # a word longer than a piece: take it whole
                stop = start + len(raw)
                while stop < len(text) and not parts[text[stop]]:
                    stop += 1
                hashes.append(_long_word(text[start:stop]))
                places.append(np.array([start]))
                start = stop
                continue
            raw, space = raw[:gaps[-1] + 1], space[:gaps[-1] + 1]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], space, [True])).view(np.int8)))
        begins, ends = edges[::2], edges[1::2]
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((_LOWER[raw] + np.uint64(1)) * _POW[:len(raw)])))
        hashes.append(mixed((sums[ends] - sums[begins]) * _INV[begins] + (ends - begins).astype(np.uint64)))
        places.append(begins + start)
        start += len(raw)
    return np.concatenate(hashes), np.concatenate(places)


def _long_word(word: bytes) -> np.ndarray:
    value = len(word)
    for at in range(0, len(word), _PIECE):
        raw = np.frombuffer(word[at:at + _PIECE], dtype=np.uint8)
        value += int(np.sum((_LOWER[raw] + np.uint64(1)) * _POW[:len(raw)])) * pow(_BASE, at, 1 << 64)
    return mixed(np.array([value % (1 << 64)], dtype=np.uint64))
