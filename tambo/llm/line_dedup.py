"""Remove lines that repeat an earlier line of the corpus, word for word or nearly.

An exact join of word sets. Each line's words are ordered from rare to common. Two alike lines must then share one of
their first few words (the prefix), and lines that share one are tested by length, by the word's position and by a parity
sketch, none of which loses a match. What remains is compared word by word.

A line needs only one earlier match to go. So of all lines that pass these tests only the likeliest is fetched and
compared first, which settles most lines of a large group of near copies. Lines still unsettled are compared with all.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.common import mixed, rejoin, shuffles_freed, staged, word_hashes
from tambo.llm.set_join import in_parts, parities
from tambo.operators.joins import join_small
from tambo.sources.io import materialize

#: Cells of the table that orders words by how common they are. Its size is fixed, so every task can have it.
CELLS = 1 << 20

#: Lines under one word that meet in one task, about; the lines of a more common word are dealt out to several.
TOGETHER = 50_000

#: Prefix words that a task takes, about, and pairs of lines that it tests at a time.
WORDS_PER_TASK, PAIRS_AT_A_TIME = 400_000, 1 << 20

#: Lines with more distinct words have a parity sketch of 256 bits, others of 128.
LONG = 150

#: Bits of a word's hash that the prefix keeps.
WORD_BITS = 40

SKETCH = ("sketch_a", "sketch_b", "sketch_c", "sketch_d")

SPACES = r"[\x20\x09-\x0D]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame) -> np.ndarray:
    """How often the words of each hash cell occur in all texts. The table's size is fixed."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CELLS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                words, _ = word_hashes(text.encode("utf-8", "replace"))
                np.add.at(total, (words % np.uint64(CELLS)).astype(np.int64), 1)
        cell = np.flatnonzero(total)
        yield pd.DataFrame({"cell": cell.astype(np.int32), "n": total[cell]})

    found = docs.select("text").mapInPandas(count, "cell int, n long").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    table = np.zeros(CELLS, dtype=np.int64)
    table[found["cell"].to_numpy()] = found["n"].to_numpy()
    return table


def word_sets(texts: Sequence[str], least_words: int, rank: np.ndarray) -> tuple[np.ndarray, ...]:
    """Lines of at least `least_words` words: the text and the place there of each line, then, for each distinct word of
    a line, the line's number and the word's hash. Lines come in order, their words from rare to common."""
    raw = [t.encode("utf-8", "replace") for t in texts]
    whole = b"\n".join(raw)
    words, places = word_hashes(whole)
    breaks = np.flatnonzero(np.frombuffer(whole, dtype=np.uint8) == 10)
    line = np.searchsorted(breaks, places)
    long = np.bincount(line, minlength=len(breaks) + 1) >= least_words
    first = np.searchsorted(breaks, np.cumsum([0] + [len(r) + 1 for r in raw[:-1]]))
    number = np.flatnonzero(long)
    text = np.searchsorted(first, number, side="right") - 1
    own = long[line]
    owner, word = (np.cumsum(long) - 1)[line[own]], words[own]
    # One sort by line, rank of the word's cell and hash: the leading bits of each, packed into 64.
    bits = max(1, len(number).bit_length())
    cell_bits = (CELLS - 1).bit_length()
    order = np.argsort((owner.astype(np.uint64) << np.uint64(64 - bits))
                       | (rank[word % np.uint64(CELLS)].astype(np.uint64) << np.uint64(64 - bits - cell_bits))
                       | (word >> np.uint64(bits + cell_bits)))
    owner, word = owner[order], word[order]
    new = np.ones(len(owner), dtype=bool)
    new[1:] = (owner[1:] != owner[:-1]) | (word[1:] != word[:-1])
    return text, number - first[text], owner[new], word[new]


def summaries(docs: DataFrame, percent: int, least_words: int) -> DataFrame:
    """For each line of at least `least_words` words: its number of distinct words, a 128-bit key that equal sets share, a
    parity sketch, and its prefix, the rarest words. Words that occur only once in the corpus are left out of it; `skipped`
    counts them. Bits 128 to 255 of the sketch are in `sketch_c` and `sketch_d`, 0 for lines of up to `LONG` words;
    `sketch_a` and `sketch_b` fold all 256 bits into 128. `shares` tells to how many tasks the lines under a word are dealt out."""
    counts = word_counts(docs)
    order = np.argsort(counts, kind="stable")
    rank = np.empty(CELLS, dtype=np.int32)
    rank[order] = np.arange(CELLS, dtype=np.int32)
    once = int((counts <= 1).sum())
    tables = docs.sparkSession.sparkContext.broadcast((rank, (counts[order] // TOGETHER + 1).astype(np.int32)))

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, shares = tables.value
        for batch in batches:
            texts = pd.Series(batch.column("text").to_pylist(), dtype=object)
            ids = batch.column("doc_id")
            for part in in_parts(texts):
                text, place, owner, word = word_sets(texts[part].tolist(), least_words, rank)
                size = np.bincount(owner, minlength=len(text))
                end = np.cumsum(size)
                sums = np.zeros((2, len(word) + 1), np.uint64)
                np.cumsum(mixed(word + np.uint64(1)), out=sums[0, 1:])
                np.cumsum(mixed(word ^ np.uint64(0x5851F42D4C957F2D)), out=sums[1, 1:])
                keys = (sums[:, end] - sums[:, end - size]).view(np.int64)
                # A set so small that one word more or less is too much matches only equal sets and needs no prefix.
                length = np.where(size * 100 >= percent * (size + 1), size - -(-size * percent // 100) + 1, 0)
                rarest = np.arange(len(word)) - (end - size)[owner] < length[owner]
                owner_p, prefix = owner[rarest], word[rarest]
                common = rank[prefix % np.uint64(CELLS)]
                kept = common >= once
                held = np.bincount(owner_p[kept], minlength=len(text))
                offsets = pa.array(np.concatenate(([0], np.cumsum(held))).astype(np.int32))
                bits = parities(owner, word, len(text), 4)
                folded, upper = bits[:, :2] ^ bits[:, 2:], np.where(size[:, None] > LONG, bits[:, 2:], 0)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text + part.start)), pa.array(place.astype(np.int32)),
                     pa.array(size.astype(np.int32)),
                     pa.array(keys[0]), pa.array(keys[1]),
                     *[pa.array(np.ascontiguousarray(half[:, i])) for half in (folded, upper) for i in (0, 1)],
                     pa.array(np.bincount(owner_p[~kept], minlength=len(text)).astype(np.int32)),
                     pa.ListArray.from_arrays(offsets, pa.array(
                         (prefix[kept] >> np.uint64(64 - WORD_BITS)).view(np.int64))),
                     pa.ListArray.from_arrays(offsets, pa.array(shares[common[kept]]))],
                    ["doc_id", "part", "size", "key_a", "key_b", *SKETCH, "skipped", "prefix", "shares"])

    return docs.mapInArrow(summarize, "doc_id long, part int, size int, key_a long, key_b long, sketch_a long, "
                                      "sketch_b long, sketch_c long, sketch_d long, skipped int, prefix array<long>, "
                                      "shares array<int>")


def may_match(line: Column, other: Column, percent: int) -> Column:
    """Whether `other` is earlier and can be `percent` % alike, by both lengths, the shared word's places and sketches."""
    total = line["size"] + other["size"]
    reach = F.least(line["size"] - line["place"], other["size"] - other["place"])
    differ = sum(F.bit_count(line[s].bitwiseXOR(other[s])) for s in SKETCH[:2])
    return ((F.struct(other["doc_id"], other["part"]) < F.struct(line["doc_id"], line["part"]))
            & (reach * (100 + percent) >= total * percent) & (differ * (100 + percent) <= total * (100 - percent)))


def likeliest(word: np.ndarray, doc_id: np.ndarray, part: np.ndarray, size: np.ndarray, place: np.ndarray,
              sketch: np.ndarray, percent: int) -> tuple[np.ndarray, ...]:
    """For each line with earlier lines under the same word that can be `percent` % alike, by the tests of `may_match`:
    its row, the row whose sketch is nearest, the bits in which the two differ, and how many such lines there are."""
    order = np.lexsort((size, word))
    word, size, sketch = word[order], size[order], sketch[:, order]
    left = size - place[order]
    earlier = np.empty(len(order), dtype=np.int64)
    earlier[np.lexsort((part[order], doc_id[order]))] = np.arange(len(order))
    # Under a word, lines stand by size. Those long enough to match a line are the stretch right before it.
    run = np.cumsum(np.concatenate(([0], word[1:] != word[:-1])))
    step = int(size.max()) + 1
    span = np.arange(len(order)) - np.searchsorted(run * step + size, run * step - (-size * percent // 100))
    ends = np.cumsum(span)
    # Only the best match so far is kept for each line, so a large group of near copies takes no more memory than its lines.
    n, least = np.zeros(len(order), dtype=np.int64), np.full(len(order), np.iinfo(np.int64).max)
    match = np.full(len(order), len(order))
    begin = 0
    while begin < len(order):
        done = ends[begin - 1] if begin else 0
        end = max(begin + 1, int(np.searchsorted(ends, done + PAIRS_AT_A_TIME)))
        spans = span[begin:end]
        a = np.repeat(np.arange(begin, end), spans)
        b = a - 1 - (np.arange(len(a)) - np.repeat(np.cumsum(spans) - spans, spans))
        begin = end
        near = np.minimum(left[a], left[b]) * (100 + percent) >= (size[a] + size[b]) * percent
        a, b = a[near], b[near]
        most = (size[a] + size[b]) * (100 - percent) // (100 + percent)
        apart = sketch[:, a] ^ sketch[:, b]
        differ = np.bitwise_count(apart[:2]).sum(axis=0, dtype=np.int64)
        fine = np.bitwise_count(np.concatenate((apart[:2] ^ apart[2:], apart[2:]))).sum(axis=0, dtype=np.int64)
        differ = np.where((size[a] > LONG) & (size[b] > LONG), fine, differ)
        near = differ <= most
        a, b, differ = a[near], b[near], differ[near]
        later = earlier[a] > earlier[b]
        line, other = np.where(later, a, b), np.where(later, b, a)
        np.add.at(n, line, 1)
        better = (differ < least[line]) | ((differ == least[line]) & (other < match[line]))
        line, other, differ = line[better], other[better], differ[better]
        best = np.lexsort((other, differ, line))
        best = best[np.diff(line[best], prepend=-1) != 0]
        least[line[best]], match[line[best]] = differ[best], other[best]
    line = np.flatnonzero(n)
    return order[line], order[match[line]], least[line], n[line]


def first_candidates(lines: DataFrame, percent: int) -> DataFrame:
    """The likeliest earlier match of each line that has any: line, other (doc_id, part) and `more`, whether others remain.

    `lines` are summaries. Each goes to a task for every word of its prefix. A task takes some hundred thousand of these.
    """
    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if rows is None or not len(rows):
            return
        word, doc_id, part, size, place = (rows[c].to_numpy() for c in ("word", "doc_id", "part", "size", "place"))
        sketch = np.stack([rows[c].to_numpy() for c in SKETCH]).view(np.uint64)
        line, other, differ, n = likeliest(word, doc_id, part, size.astype(np.int64), place.astype(np.int64), sketch, percent)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c) for c in (doc_id[line], part[line], doc_id[other], part[other], differ, n)],
            ["doc_id", "part", "other_id", "other_part", "differ", "n"])

    tasks = 1 + (lines.agg(F.sum(F.size("prefix"))).first()[0] or 0) // WORDS_PER_TASK
    # Lines under a very common word are dealt out to shares 1, 2, ...; share 0 holds all lines of any other word.
    share = F.when(F.col("_w.shares") == 1, 0).otherwise(F.pmod(F.xxhash64("doc_id", "part"), F.col("_w.shares")) + 1)
    under = prefix_words(lines).withColumn("word", F.col("word") + F.shiftleft(share.cast("long"), WORD_BITS)).drop("_w")
    met = under.repartition(tasks, "word").mapInArrow(
        meet, "doc_id long, part int, other_id long, other_part int, differ long, n long")
    other = F.struct(F.col("other_id").alias("doc_id"), F.col("other_part").alias("part"))
    return met.groupBy(F.struct("doc_id", "part").alias("line")).agg(
        F.min(F.struct("differ", other.alias("other")))["other"].alias("other"),
        ((F.max("n") > 1) | (F.min(other) != F.max(other))).alias("more"))


def prefix_words(lines: DataFrame) -> DataFrame:
    """A row for each word of the lines' prefixes, with the word's place in the line."""
    return lines.select("doc_id", "part", "size", *SKETCH, "skipped", F.posexplode(
        F.arrays_zip("prefix", "shares")).alias("place", "_w")).select(
        F.col("_w.prefix").alias("word"), "doc_id", "part", "size", (F.col("place") + F.col("skipped")).alias("place"),
        *SKETCH, "_w")


def matched(pairs: DataFrame, lines: DataFrame, percent: int) -> DataFrame:
    """The lines (doc_id, part) of `pairs` (line, other) whose word sets are `percent` % alike; compares the words."""
    pairs = staged(pairs.distinct())
    ends = staged(pairs.select(F.explode(F.array("line", "other")).alias("end")).select("end.*").distinct())
    words = F.array_distinct(F.array_remove(F.split(F.translate("text", CAPITALS, SMALL), SPACES), ""))
    held = staged(join_small(lines, ends, ["doc_id", "part"], "inner").select(
        F.struct("doc_id", "part").alias("node"), words.alias("words")))
    for side in ("line", "other"):
        pairs = pairs.join(held.select(F.col("node").alias(side), F.col("words").alias(f"words_{side}")), side)
    both = F.size(F.array_intersect("words_line", "words_other"))
    alike = both * (100 + percent) >= (F.size("words_line") + F.size("words_other")) * percent
    return staged(pairs.where(alike).select("line.*").distinct())


def matching_lines(docs: DataFrame, percent: int, least_words: int) -> DataFrame:
    """The lines (doc_id, part) that an earlier line matches."""
    docs = docs.where(F.col("doc_id").isNotNull() & F.col("text").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"), "text")
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n", -1)).alias("part", "text"))
    known = materialize(summaries(docs, percent, least_words))
    node = F.struct("doc_id", "part")

    # Lines with equal sets: the first stays in the race, the others go.
    groups = known.groupBy("key_a", "key_b").agg(F.min(node).alias("first"), F.count("*").alias("n")).where("n > 1")
    copies = staged(rejoin(known.select("doc_id", "part", "key_a", "key_b"), groups, ["key_a", "key_b"], "inner").where(
        node != F.col("first")).select("doc_id", "part"))
    firsts = materialize(join_small(known.drop("key_a", "key_b"), copies, ["doc_id", "part"], "left_anti"))

    found = staged(first_candidates(firsts, percent))
    close = matched(found.select("line", "other"), lines, percent)

    # Lines whose likeliest match fails but that have others, and those under a word dealt out to several tasks.
    dealt_out = firsts.where(F.exists("shares", lambda n: n > 1)).select("doc_id", "part")
    rest = staged(found.where("more").select("line.*").union(dealt_out).distinct().join(close, ["doc_id", "part"], "left_anti"))
    left = prefix_words(join_small(firsts, rest, ["doc_id", "part"], "left_semi"))
    fields = ("doc_id", "part", "size", "place", *SKETCH)
    left = staged(left.select("word", F.struct(*fields).alias("line")))
    others = prefix_words(firsts).select("word", F.struct(*fields).alias("other"))
    pairs = join_small(others, left, "word", "inner").where(may_match(F.col("line"), F.col("other"), percent))
    far = matched(pairs.select(*[F.struct(f"{end}.doc_id", f"{end}.part").alias(end) for end in ("line", "other")]),
                  lines, percent)
    return copies.union(close).union(far)


def repeated_lines(docs: DataFrame, percent: int = 80, least_words: int = 1) -> DataFrame:
    """For each document (doc_id, text) with such lines: doc_id and `repeats`, the numbers (from 0) of the lines to go.

    A line goes if an earlier line, by doc_id and then by place, has a word set at least `percent` % alike. Blank lines
    and lines of fewer than `least_words` words stay.
    """
    with shuffles_freed(docs.sparkSession):
        found = matching_lines(docs, percent, least_words)
    return found.groupBy("doc_id").agg(F.collect_set("part").alias("repeats"))


def remove_repeated_lines(docs: DataFrame, percent: int = 80, least_words: int = 1) -> DataFrame:
    """`docs` with the repeated lines taken out of `text`, and `lines_removed`, their number.

    All other columns are kept. NULL and empty texts, and rows without a doc_id, stay as they are. Of rows that repeat
    a doc_id each loses the same lines. A document whose every line repeats keeps its row with an empty text.
    """
    found = repeated_lines(docs, percent, least_words).withColumnsRenamed({"doc_id": "_repeat_id", "repeats": "_repeats"})
    joined = docs.join(found, docs["doc_id"] == found["_repeat_id"], "left")
    kept = F.filter(F.split("text", "\n", -1), lambda line, i: ~F.array_contains("_repeats", i))
    return joined.withColumn("text", F.when(F.col("_repeats").isNull(), F.col("text")).otherwise(
        F.array_join(kept, "\n"))).withColumn("lines_removed", F.coalesce(F.array_size("_repeats"), F.lit(0))).drop(
        "_repeat_id", "_repeats")


def deduplicated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents without the lines that repeat earlier ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return remove_repeated_lines(docs.select("doc_id", "text"))
