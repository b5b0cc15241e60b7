"""Exact join of texts whose token sets are alike (Jaccard), and the groups that the links form.

Tokens are words or runs of words. They are ordered from rare to common, so that two alike sets must share one of
their first few tokens (the prefix). Pairs that do are tested by size, by position and by a parity sketch, none of which
loses a link, and what remains is verified on the texts. Texts with equal sets are handled as one.

A group of thousands of near copies would give millions of pairs. So every text is first compared with one text per
prefix token, the one whose tokens are the most common. Pairs that these links connect already need no test.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tambo.llm.common import RARITY_CELLS, mixed, rejoin, staged, word_hashes
from tambo.operators.joins import join_small
from tambo.sources.io import materialize

#: Bits of the parity sketch, in 64-bit columns.
SKETCH = 4

SKETCHES = [f"sketch{i}" for i in range(SKETCH)]

#: A sketch tells little about sets with many more tokens than it has bits, so large sets have finer ones too: for each,
#: the tokens above which a set has it, and its 64-bit words.
FINE = {"fine": (64 * SKETCH, 32), "finest": (2_048, 512)}


def token_sets(texts: Sequence[str], words: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct tokens of each text: the text's number, ascending, and the token's hash.

    A token is a run of `words` words. A text with fewer words has one token, all its words. One without has none.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    starts = np.cumsum([0] + [len(r) + 1 for r in raw])
    h, places = word_hashes(b"\n".join(raw))
    text = np.searchsorted(starts, places, side="right") - 1
    count = np.bincount(text, minlength=len(raw))
    first = np.cumsum(count) - count
    owners, tokens = [], []
    for n in range(1, words + 1):
        if n == words:
            at = np.arange(len(h) - n + 1) if len(h) >= n else np.zeros(0, np.int64)
            at = at[text[at] == text[at + n - 1]]
        else:
            at = first[count == n]
        token = np.full(len(at), np.uint64(n))
        for i in range(n):
            token = mixed(token * np.uint64(0x9E3779B97F4A7C15) + h[at + i])
        owners.append(text[at])
        tokens.append(token)
    owner, token = np.concatenate(owners), np.concatenate(tokens)
    order = np.lexsort((token, owner))
    owner, token = owner[order], token[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (token[1:] != token[:-1])
    return owner[new], token[new]


def in_parts(texts: pd.Series, size: int = 1 << 21) -> Iterator[slice]:
    """Slices of a batch of about `size` characters each."""
    ends = np.cumsum([len(t) for t in texts])
    begin = 0
    while begin < len(texts):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + size)))
        yield slice(begin, end)
        begin = end


def parities(owner: np.ndarray, token: np.ndarray, sets: int, words: int) -> np.ndarray:
    """A parity sketch of 64 * `words` bits for each set, as 64-bit integers."""
    cell = (token >> np.uint64(40)).astype(np.int64) % (64 * words)
    odd = np.bincount(owner * (64 * words) + cell, minlength=sets * 64 * words) & 1
    return np.packbits(odd.astype(np.uint8).reshape(sets, 64 * words), axis=1).view(np.int64)


def summaries(texts: DataFrame, words: int) -> DataFrame:
    """For each text (doc_id, part, text): the size of its set, a 128-bit key that equal sets share, parity sketches.

    Bit c of the sketch tells whether an odd number of the set's tokens fall into cell c. Two sets differ in at least
    as many tokens as their sketches differ in bits.
    """
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in in_parts(batch["text"]):
                rows = batch[part]
                owner, token = token_sets(rows["text"].tolist(), words)
                n = len(rows)
                size = np.bincount(owner, minlength=n)
                sums = np.zeros((2, len(token) + 1), np.uint64)
                np.cumsum(mixed(token + np.uint64(1)), out=sums[0, 1:])
                np.cumsum(mixed(token ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
                end = np.cumsum(size)
                keys = (sums[:, end] - sums[:, end - size]).view(np.int64)
                bits = parities(owner, token, n, SKETCH)
                fine = {name: np.full(n, None, dtype=object) for name in FINE}
                for name, (least, length) in FINE.items():
                    large = size > least
                    own = large[owner]
                    sketches = parities((np.cumsum(large) - 1)[owner[own]], token[own], int(large.sum()), length)
                    for row, sketch in zip(np.flatnonzero(large), sketches):
                        fine[name][row] = sketch
                out = {"doc_id": rows["doc_id"].to_numpy(), "part": rows["part"].to_numpy(), "size": size,
                       "key_a": keys[0], "key_b": keys[1]}
                yield pd.DataFrame(out | {c: bits[:, i] for i, c in enumerate(SKETCHES)} | fine)

    return texts.mapInPandas(summarize, "doc_id long, part int, size int, key_a long, key_b long, "
                             + ", ".join(f"{c} long" for c in SKETCHES) + "".join(f", {c} array<long>" for c in FINE))


def token_rarity(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold a token of each hash cell, counted over all texts. The table's size is fixed."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(RARITY_CELLS, dtype=np.int64)
        for batch in batches:
            for part in in_parts(batch["text"]):
                _, token = token_sets(batch["text"][part].tolist(), words)
                total += np.bincount((token % np.uint64(RARITY_CELLS)).astype(np.int64), minlength=RARITY_CELLS)
        cell = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cell.astype(np.int32), "n": total[cell]})

    table = np.zeros(RARITY_CELLS, dtype=np.int64)
    counted = texts.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    table[counted["cell"].to_numpy(dtype=np.int64)] = counted["n"].to_numpy()
    return table


def prefixes(texts: DataFrame, words: int, percent: int, rarity: np.ndarray) -> DataFrame:
    """The rarest tokens of each text, as many as a set `percent` % alike must share one of.

    Returns token, place (of the token in its set's order), doc_id, part and common: how common the set's tokens are.
    """
    small = np.minimum(rarity, np.iinfo(np.int32).max).astype(np.int32)

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pd.Series(batch.column("text").to_pylist(), dtype=object)
            for part in in_parts(texts):
                owner, token = token_sets(texts[part].tolist(), words)
                count = small[token % np.uint64(RARITY_CELLS)]
                order = np.lexsort((token, count, owner))
                size = np.bincount(owner, minlength=part.stop - part.start)
                first = np.cumsum(size) - size
                place = np.arange(len(owner)) - first[owner]
                keep = place < (size - -(-size * percent // 100) + 1)[owner]
                common = np.bincount(owner, weights=count, minlength=len(size)) / np.maximum(size, 1)
                row = pa.array(owner[keep] + part.start)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(token[order][keep].view(np.int64)), pa.array(place[keep].astype(np.int32)),
                     batch.column("doc_id").take(row), batch.column("part").take(row),
                     pa.array(common[owner[keep]].astype(np.float32))], ["token", "place", "doc_id", "part", "common"])

    # What changes from row to row stands first: the rest then compresses to next to nothing in the shuffle.
    return texts.mapInArrow(emit, "token long, place int, doc_id long, part int, common float")


def may_be_alike(a: str, b: str, percent: int) -> Column:
    """Whether two summarized sets can be `percent` % alike, by their sizes and their sketches."""
    x, y = F.col(f"{a}.size"), F.col(f"{b}.size")
    differ = sum((F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in SKETCHES), F.lit(0))
    return ((F.least(x, y) * 100 >= F.greatest(x, y) * percent)
            & (differ * (100 + percent) <= (x + y) * (100 - percent)))


def still_alike(pairs: DataFrame, known: DataFrame, percent: int) -> DataFrame:
    """Leave out pairs of large sets (a, b) whose finer sketches show that they can't be `percent` % alike."""
    for name in FINE:
        fine = known.where(F.col(name).isNotNull()).select(F.struct("doc_id", "part").alias("_node"), name)
        for side in ("a", "b"):
            own = fine.select(F.col("_node").alias(f"_node_{side}"), F.col(name).alias(f"_fine_{side}"))
            pairs = pairs.join(own, F.struct(f"{side}.doc_id", f"{side}.part") == F.col(f"_node_{side}"), "left")
        differ = F.aggregate(F.zip_with("_fine_a", "_fine_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0),
                             lambda total, n: total + n)
        possible = differ * (100 + percent) <= (F.col("a.size") + F.col("b.size")) * (100 - percent)
        pairs = pairs.where(F.coalesce(possible, F.lit(True))).select("a", "b")
    return pairs.distinct()


def verify(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Keep the pairs (a, b) of texts that are `percent` % alike. Texts are fetched for these pairs only.

    Before two whole sets are compared, their prefixes must meet in two further token orders.
    """
    def alike(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def prefix(tokens: np.ndarray, salt: int) -> np.ndarray:
            keep = len(tokens) - -(-len(tokens) * percent // 100) + 1
            h = mixed(tokens ^ np.uint64(salt))
            return h if keep >= len(h) else np.partition(h, keep - 1)[:keep]

        for batch in batches:
            good = []
            for begin in range(0, len(batch), 500):
                rows = batch[begin:begin + 500]
                owner, token = token_sets(rows["text_a"].tolist() + rows["text_b"].tolist(), words)
                sets = np.split(token, np.searchsorted(owner, np.arange(1, 2 * len(rows))))
                for x, y in zip(sets, sets[len(rows):]):
                    meet = len(x) and len(y) and all(len(np.intersect1d(prefix(x, s), prefix(y, s))) for s in (1, 2))
                    both = len(np.intersect1d(x, y, assume_unique=True)) if meet else 0
                    good.append(both > 0 and 100 * both >= percent * (len(x) + len(y) - both))
            yield batch.loc[np.array(good, dtype=bool), ["a_id", "a_part", "b_id", "b_part"]]

    flat = pairs.select(F.col("a.doc_id").alias("a_id"), F.col("a.part").alias("a_part"),
                        F.col("b.doc_id").alias("b_id"), F.col("b.part").alias("b_part"))
    ends = F.explode(F.array(F.struct("a.doc_id", "a.part"), F.struct("b.doc_id", "b.part")))
    needed = staged(pairs.select(ends.alias("end")).select("end.*").distinct())
    held = join_small(texts, needed, ["doc_id", "part"], "inner")
    for side in ("a", "b"):
        flat = flat.join(held.select(F.col("doc_id").alias(f"{side}_id"), F.col("part").alias(f"{side}_part"),
                                     F.col("text").alias(f"text_{side}")), [f"{side}_id", f"{side}_part"])
    return flat.select("a_id", "a_part", "b_id", "b_part", "text_a", "text_b").mapInPandas(
        alike, "a_id long, a_part int, b_id long, b_part int").select(
        F.struct(F.col("a_id").alias("doc_id"), F.col("a_part").alias("part")).alias("a"),
        F.struct(F.col("b_id").alias("doc_id"), F.col("b_part").alias("part")).alias("b"))


def components(links: DataFrame) -> DataFrame:
    """The smallest member (root) that each linked node reaches. `links` has a and b.

    Every node links its larger neighbours to its smallest one, then the smaller ones too, until only stars are left.
    The number of rounds grows with the logarithm of the longest chain. Each round's links are written as a table, whose
    size Spark knows, so that short lists are joined without a shuffle.
    """
    edges = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = rejoin(both, least, ["a"], "inner").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = rejoin(large, least, ["a"], "inner")
        edges = materialize(small.select("a", F.col("m").alias("b")).union(
            small.where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select("a", F.col("b").alias("root"))
        before = now


def similar_groups(texts: DataFrame, words: int, percent: int = 75) -> DataFrame:
    """Group texts by links between sets at least `percent` % alike: doc_id, part, size, root_id, root_part.

    `texts` has doc_id, part and text, none NULL, and is read several times. The root is the smallest (doc_id, part)
    that a text reaches by links, itself included; equal sets are linked, empty ones are not. Rows that repeat a
    (doc_id, part) are grouped together.
    """
    node = F.struct("doc_id", "part")
    known = materialize(summaries(texts, words))
    firsts = materialize(known.where("size > 0").groupBy("key_a", "key_b").agg(
        F.min(F.struct("doc_id", "part", "size", *SKETCHES)).alias("s")).select("key_a", "key_b", "s.*"))
    copies = staged(known.select("doc_id", "part").join(firsts, ["doc_id", "part"], "left_anti"))
    rare = prefixes(join_small(texts, copies, ["doc_id", "part"], "left_anti"), words, percent, token_rarity(texts, words))
    bucket = Window.partitionBy("token")
    hub = F.max(F.struct("common", "doc_id", "part")).over(bucket)
    shared = staged(rare.withColumn("hub", hub).withColumn("_n", F.count("*").over(bucket)).where("_n > 1").select(
        "token", node.alias("node"), "place", F.struct("hub.doc_id", "hub.part").alias("hub")))
    facts = firsts.select(node.alias("node"), F.struct("doc_id", "part", "size", *SKETCHES).alias("fact"))

    def with_facts(pairs: DataFrame) -> DataFrame:
        for side in ("a", "b"):
            pairs = pairs.join(facts.select(F.col("node").alias(side), F.col("fact").alias(f"fact_{side}")), side)
        return pairs.select(F.col("fact_a").alias("a"), F.col("fact_b").alias("b"))

    to_hub = with_facts(shared.where("node != hub").select(F.col("node").alias("a"), F.col("hub").alias("b")).distinct())
    compared = staged(to_hub.where(may_be_alike("a", "b", percent)))
    links = staged(verify(staged(still_alike(compared, known, percent)), texts, words, percent))
    roots = components(links)

    # Whatever shares a token but isn't connected yet is compared pair by pair.
    placed = rejoin(shared, roots.withColumnRenamed("a", "node"), ["node"]).withColumn("root", F.coalesce("root", "node"))
    main = F.min("root").over(bucket)
    mixed_buckets = placed.withColumn("main", main).withColumn("last", F.max("root").over(bucket)).where("main != last")
    open_rows = staged(mixed_buckets.join(facts, "node").select("token", "place", "root", "main", "fact"))
    a = open_rows.where("root != main").select("token", F.col("place").alias("place_a"), F.col("root").alias("root_a"),
                                               F.col("fact").alias("a"))
    b = open_rows.select("token", F.col("place").alias("place_b"), F.col("root").alias("root_b"), "main",
                         F.col("fact").alias("b"))
    reach = F.least(F.col("a.size") - F.col("place_a"), F.col("b.size") - F.col("place_b"))
    rest = a.join(b, (a["token"] == b["token"]) & (F.col("root_a") != F.col("root_b"))
                  & ((F.col("root_b") == F.col("main")) | (F.col("root_a") < F.col("root_b")))
                  & (reach * (100 + percent) >= (F.col("a.size") + F.col("b.size")) * percent)
                  & may_be_alike("a", "b", percent)).select("a", "b").distinct()
    ends = [F.struct(f"{x}.doc_id", f"{x}.part") for x in ("a", "b")]
    pair = F.struct(F.least(*ends).alias("low"), F.greatest(*ends).alias("high"))
    rest = rest.withColumn("pair", pair).join(compared.select(pair.alias("pair")), "pair", "left_anti").drop("pair")
    links = links.union(verify(staged(still_alike(rest, known, percent)), texts, words, percent))
    roots = components(links)

    grouped = rejoin(firsts.select("key_a", "key_b", node.alias("node")), roots.withColumnRenamed("a", "node"), ["node"])
    least = grouped.select("key_a", "key_b", F.coalesce("root", "node").alias("root"))
    return rejoin(known.select("doc_id", "part", "size", "key_a", "key_b"), least, ["key_a", "key_b"]).select(
        "doc_id", "part", "size", F.coalesce("root.doc_id", "doc_id").alias("root_id"),
        F.coalesce("root.part", "part").alias("root_part"))
