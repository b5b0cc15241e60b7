"""Fingerprints of whole texts that stay alike when a text is edited.

A pointer walks over a text. At each step shared random coins say, for the character under it, whether it moves on.
Two texts that differ by a few edits soon walk in step again, so their edit distance becomes a number of steps at which
they show different characters. Steps drawn alike for all texts are kept, one for each place of the fingerprint.
Texts that agree in a band of places are compared by all places, which finds the near copies.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambo.llm.common import mixed, rejoin, shuffles_freed, staged
from tambo.llm.set_join import components
from tambo.operators.joins import join_small

PLACES = 64

#: Characters share coins by class; coins repeat after a period of steps.
CLASSES, PERIOD = 64, 1 << 16

#: Texts that agree in a band and are compared by one task, about.
TOGETHER = 2_000


@functools.lru_cache(maxsize=1)
def waits() -> np.ndarray:
    """For each class and step, the steps until the pointer moves on: 1, or more with falling probability."""
    coins = np.random.default_rng(20240229).random((CLASSES, PERIOD)) < 0.5
    coins[:, -1] = True
    step = np.arange(PERIOD)
    heads = np.where(coins, step, PERIOD)
    return (np.minimum.accumulate(heads[:, ::-1], axis=1)[:, ::-1] - step + 1).astype(np.int32).ravel()


@functools.lru_cache(maxsize=8)
def drawn_steps(blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Which steps fill each place, for walks of up to `blocks` periods: the place's number and the step, in order.

    Each step has a place and a random priority. A place shows its step of best priority among those of the walk, so
    walks of nearly equal length show the same steps.
    """
    best, places, steps = np.full(PLACES, np.inf), [], []
    for block in range(blocks):
        step = np.arange(block * PERIOD, (block + 1) * PERIOD, dtype=np.uint64)
        h = mixed(step + np.uint64(77))
        place, priority = (h % np.uint64(PLACES)).astype(np.int64), (h >> np.uint64(11)).astype(float) / 2.0 ** 53
        order = np.argsort(place, kind="stable")
        key = np.minimum(priority, best[place])[order] - 2.0 * place[order]
        low = np.minimum.accumulate(key)
        new = (priority[order] < best[place[order]]) & (low == key) & (np.append(np.inf, low[:-1]) > key)
        places.append(place[order][new])
        steps.append(step[order][new].astype(np.int64))
        np.minimum.at(best, place, priority)
    place, step = np.concatenate(places), np.concatenate(steps)
    order = np.lexsort((step, place))
    return place[order], step[order]


def walk(codes: list[np.ndarray]) -> Iterator[np.ndarray]:
    """For each text, given longest first, the step at which the pointer comes to each character, and the last step."""
    table, longest = waits(), len(codes[0])
    alive = np.searchsorted([-len(c) for c in codes], -np.arange(longest), side="left")  # texts with a character there
    step = np.zeros(len(codes), dtype=np.int64)
    seen = np.zeros((longest + 1, len(codes)), dtype=np.int32 if longest < 1 << 28 else np.int64)
    classes = np.zeros((len(codes), longest), dtype=np.int32)
    for i, c in enumerate(codes):
        classes[i, :len(c)] = (mixed(c.astype(np.uint64)) % np.uint64(CLASSES)).astype(np.int32) * PERIOD
    classes = np.ascontiguousarray(classes.T)
    for at in range(longest):
        n = alive[at]
        step[:n] += table[classes[at, :n] + (step[:n] & (PERIOD - 1))]
        seen[at + 1] = step
    seen = np.ascontiguousarray(seen.T)
    for i, c in enumerate(codes):
        yield seen[i, :len(c) + 1]


def fingerprints(texts: list[str], cells: int = 1 << 22) -> list[bytes]:
    """One byte for each place of each text, 0 where a short text has no step. Equal texts have equal fingerprints.

    A step shows the character under the pointer and the three after it. Texts are walked together, longest first,
    in groups whose steps fill about `cells` numbers.
    """
    codes = [np.frombuffer(t.encode("utf-32-le", "surrogatepass"), dtype="<u4") for t in texts]
    order = sorted(range(len(texts)), key=lambda i: -len(codes[i]))
    out = [bytes(PLACES)] * len(texts)
    begin = 0
    while begin < len(order) and len(codes[order[begin]]):
        group = order[begin:begin + max(1, cells // len(codes[order[begin]]))]
        group = [i for i in group if len(codes[i])]
        begin += len(group)
        for i, seen in zip(group, walk([codes[i] for i in group])):
            place, step = drawn_steps(1 << int(seen[-1] // PERIOD).bit_length())
            last = np.searchsorted(place * (1 << 40) + step, np.arange(PLACES) * (1 << 40) + int(seen[-1])) - 1
            filled = (last >= 0) & (place[last] == np.arange(PLACES))
            at = np.searchsorted(seen, step[last[filled]], side="right") - 1
            padded = np.append(codes[i], [0, 0, 0]).astype(np.uint64)
            shown = np.zeros(len(at), dtype=np.uint64)
            for k in range(4):
                shown = mixed(shown + padded[at + k] + np.uint64(k + 1))
            print_ = np.zeros(PLACES, dtype=np.uint8)
            print_[filled] = shown % np.uint64(255) + np.uint64(1)
            out[i] = print_.tobytes()
    return out


def likeness(a: bytes, b: bytes) -> float:
    """The share of places, among those that either text fills, at which two fingerprints agree; 1 for two empty ones."""
    x, y = np.frombuffer(a, dtype=np.uint8), np.frombuffer(b, dtype=np.uint8)
    used = (x > 0) | (y > 0)
    return float((x == y)[used].mean()) if used.any() else 1.0


def with_next_text(docs: DataFrame) -> DataFrame:
    """Deal out `docs` (doc_id, text) in ranges of falling doc_id, each range followed by the first rows of the next.

    Returns doc_id, text, range and extra (rows that only lend their text to the row before), sorted by range, extra
    and falling doc_id. After the last document comes the first one. A range's bounds are quantiles of the ids; there
    are as many ranges as shuffle partitions.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = docs.agg(F.percentile_approx("doc_id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0]
    bounds = sorted(set(bounds or []))
    numbered = docs.withColumn("range", F.size(F.filter(F.array(*map(F.lit, bounds)) if bounds else F.array(F.lit(None)),
                                                        lambda b: b < F.col("doc_id"))))
    tops = sorted(numbered.groupBy("range").agg(F.max("doc_id")).collect())  # one row per range
    lenders = docs.sparkSession.createDataFrame(
        [(top, tops[(i + 1) % len(tops)][0]) for i, (_, top) in enumerate(tops)], "_top long, _lends int")
    numbered = numbered.join(F.broadcast(lenders), F.col("doc_id") == F.col("_top"), "left")
    lends = F.col("_lends")
    copies = F.array_compact(F.array(F.struct(F.col("range"), F.lit(False).alias("extra")), F.when(
        lends.isNotNull(), F.struct(lends.alias("range"), F.lit(True).alias("extra")))))
    dealt = numbered.select("doc_id", "text", F.explode(copies).alias("copy")).select("doc_id", "text", "copy.*")
    return dealt.repartition(ranges, "range").sortWithinPartitions("range", "extra", F.desc("doc_id"), "text")


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text of `docs` (doc_id, text) and an edited version of it.

    In the edited version the last third of the characters gives way to as many from the start of the next document,
    by falling doc_id. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint (binary), near_edited and
    near_next: how alike the text's fingerprint is to those of its edited version and of the next document.
    NULL texts are empty. Rows without a doc_id are left out. Rows that repeat a doc_id follow each other by text.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in batches:
            rows = pd.concat([held, batch], ignore_index=True)
            held = rows.iloc[-1:]
            begin, size = 0, rows["text"].str.len().cumsum().to_numpy()
            while begin < len(rows) - 1:
                end = min(len(rows) - 1, max(begin + 1, int(np.searchsorted(size, size[begin] + (1 << 22)))))
                yield compare(rows.iloc[begin:end + 1])
                begin = end

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        texts = rows["text"].tolist()
        edited = [t[:len(t) - len(t) // 3] + after[:len(t) // 3] for t, after in zip(texts, texts[1:])]
        prints = fingerprints(texts + edited)
        own, changed = prints[:len(texts)], prints[len(texts):]
        out = pd.DataFrame({
            "doc_id": rows["doc_id"].iloc[:-1], "n_chars": [len(t) for t in texts[:-1]],
            "edited_sha256": [hashlib.sha256(t.encode()).digest() for t in edited],
            "fingerprint": own[:-1], "edited_fingerprint": changed,
            "near_edited": [likeness(a, b) for a, b in zip(own, changed)],
            "near_next": [likeness(a, b) for a, b in zip(own, own[1:])]})
        return out[~rows["extra"].iloc[:-1].to_numpy()]

    texts = docs.where(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return with_next_text(texts).mapInPandas(
        run, "doc_id long, n_chars long, edited_sha256 binary, fingerprint binary, edited_fingerprint binary, "
             "near_edited double, near_next double")


def alike(x: np.ndarray, y: np.ndarray, least: float) -> np.ndarray:
    """Whether fingerprints, the last axis of `x` and `y`, are at least `least` alike. One of each two fills a place."""
    same, used = ((x == y) & (x > 0)).sum(axis=-1), ((x > 0) | (y > 0)).sum(axis=-1)
    return same / used >= least


def links_within(group: np.ndarray, prints: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """For all rows of a group that pairs at least `least` alike connect, each with the first of them.

    `group` is sorted. Each row is compared with the first of its group. What that leaves unconnected is compared with
    all other rows of the group.
    """
    start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
    end = np.append(start[1:], len(group))
    first = np.repeat(start, end - start)
    near = alike(prints, prints[first], least)
    linked = np.flatnonzero(near & (first != np.arange(len(group))))
    a, b = [linked], [first[linked]]
    for i in np.flatnonzero(~np.logical_and.reduceat(near, start)):
        rows = np.arange(start[i], end[i])
        head, reached, left = start[i], rows[near[rows]][1:], rows[~near[rows]]
        while len(left):
            if not len(reached):
                head, reached, left = left[0], left[:1], left[1:]
                continue
            some, reached = np.split(reached, [max(1, 10_000 // len(left))])
            hit = alike(prints[some][:, None], prints[left][None], least).any(axis=0)
            a.append(left[hit])
            b.append(np.full(hit.sum(), head))
            reached, left = np.append(reached, left[hit]), left[~hit]
    return np.concatenate(a), np.concatenate(b)


def links(rows: DataFrame, nodes: DataFrame, keys: list[str], least: float) -> DataFrame:
    """Links (a, b) that connect the near copies among the `rows` (node) with equal `keys`; `nodes` has fingerprints."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = pd.DataFrame()
        for batch in itertools.chain(batches, [None]):
            rows = held if batch is None else pd.concat([held, batch], ignore_index=True)
            if not len(rows):
                continue
            differs = (rows[keys] != rows[keys].shift()).any(axis=1).to_numpy()
            whole = len(rows) if batch is None else int(np.flatnonzero(differs)[-1])  # the last group may go on
            rows, held = rows.iloc[:whole], rows.iloc[whole:]
            if whole:
                prints = np.frombuffer(b"".join(rows["fingerprint"]), dtype=np.uint8).reshape(-1, PLACES)
                ends = links_within(np.cumsum(differs[:whole]), prints, least)
                yield pd.DataFrame({f"{side}_{c}": rows[c].to_numpy()[at] for side, at in zip("ab", ends)
                                    for c in ("doc_id", "part")})

    full = rows.join(nodes, "node").select(*keys, "node.*", "fingerprint")
    found = full.repartition(*keys).sortWithinPartitions(*keys, "doc_id", "part").mapInPandas(
        run, "a_doc_id long, a_part int, b_doc_id long, b_part int")
    return found.select(*[F.struct(F.col(f"{side}_doc_id").alias("doc_id"), F.col(f"{side}_part").alias("part")).alias(side)
                          for side in "ab"]).distinct()


def near_copies(prints: DataFrame, least: float = 0.8) -> DataFrame:
    """Add near_id to `prints` (doc_id, fingerprint): the smallest doc_id that a text reaches by links, its own included.

    Texts whose fingerprints are at least `least` (above 0) alike are linked. Texts that fill no place are near to nothing.

    Fingerprints are cut into bands, so narrow that linked texts have fewer places that differ than bands that either
    fills. They must then agree in a whole band, and only texts that do are compared. Equal fingerprints count as one.
    A band that more than `TOGETHER` share is dealt out to shares. Texts that links within the shares leave unconnected
    then meet all others of the band.
    """
    width = next(w for w in (32, 16, 8, 4, 2, 1) if (1 - least) * w < 1)
    firsts = prints.where(F.col("fingerprint") != F.lit(bytes(PLACES))).groupBy("fingerprint").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("n"))
    part = F.row_number().over(Window.partitionBy("doc_id").orderBy("fingerprint"))  # a doc_id can have several texts
    nodes = staged(firsts.select(F.struct("doc_id", part.alias("part")).alias("node"), "fingerprint", "n"))
    bands = [(i, F.substring("fingerprint", 1 + i, width)) for i in range(0, PLACES, width)]
    keys = F.array_compact(F.array(*[F.when(b != F.lit(bytes(width)), F.xxhash64(F.lit(i), b)) for i, b in bands]))
    banded = nodes.select("node", F.explode(keys).alias("band"))
    shared = banded.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")

    def share(n: Column, salt: int) -> Column:
        return F.pmod(F.xxhash64("node", F.lit(salt)), F.ceil(n / TOGETHER)).cast("int")

    met = staged(rejoin(banded, shared, ["band"], "inner").withColumn("share", share(F.col("n"), 0)))
    roots = components(links(met.select("band", "share", "node"), nodes, ["band", "share"], least))

    crowded = met.where(F.col("n") > TOGETHER).select("band", "node")
    if not crowded.isEmpty():
        placed = staged(rejoin(crowded, roots.withColumnRenamed("a", "node"), ["node"]).withColumn(
            "root", F.coalesce("root", "node")))
        main = placed.groupBy("band", "root").agg(F.count("*").alias("n")).groupBy("band").agg(
            F.max(F.struct("n", "root")).alias("main"), F.sum("n").alias("n")).select(
            "band", "n", F.col("main.root").alias("main"), (F.col("n") - F.col("main.n")).alias("others")).where("others > 0")
        # Cells of a grid: those outside the main group fill a row of cells each, and all texts fill a column.
        row, column = share(F.col("others"), 1), share(F.col("n"), 2)
        down = F.transform(F.sequence(F.lit(0), F.ceil(F.col("others") / TOGETHER).cast("int") - 1),
                           lambda r: F.struct(r.alias("row"), column.alias("column")))
        across = F.transform(F.sequence(F.lit(0), F.ceil(F.col("n") / TOGETHER).cast("int") - 1),
                             lambda c: F.struct(row.alias("row"), c.alias("column")))
        cells = F.when(F.col("root") == F.col("main"), down).otherwise(F.array_union(down, across))
        dealt = rejoin(placed, main, ["band"], "inner").select("band", "node", F.explode(cells).alias("cell"))
        more = links(dealt.select("band", "cell.*", "node"), nodes, ["band", "row", "column"], least)
        roots = components(roots.withColumnRenamed("root", "b").union(more))

    # Most texts are near to themselves only; the others' fingerprints usually fit every task.
    near = nodes.join(roots.withColumnRenamed("a", "node"), "node", "left").withColumn("near_id", F.coalesce(
        "root.doc_id", "node.doc_id")).where((F.col("n") > 1) | (F.col("near_id") != F.col("node.doc_id")))
    return join_small(prints, staged(near.select("fingerprint", "near_id")), ["fingerprint"]).select(
        *prints.columns, F.coalesce("near_id", "doc_id").alias("near_id"))


def document_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions, with the near copies that they show."""
    with shuffles_freed(spark):
        found = near_copies(staged(fingerprint_edits(spark.read.parquet(f"{tables}/documents.parquet"))))
    return found.select("doc_id", "n_chars", *[F.lower(F.hex(c)).alias(c) for c in (
        "edited_sha256", "fingerprint", "edited_fingerprint")], "near_edited", "near_next", "near_id")
