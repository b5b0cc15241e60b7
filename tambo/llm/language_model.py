"""How likely texts are, by a language model that knows every word it may meet.

A word can be cut into pieces of an existing subword vocabulary in many ways. These cuts form a lattice, and the word's
likelihood is the sum over all of them, found in log space from left to right. Words of the training texts are arcs of
their own that span the whole word: they hold the share of their count, less a discount, and the discounts are what the
pieces share out. So frequent words are as likely as they are common, and new ones as likely as they are spelled.

Texts of different languages use different words and spellings. The model learns both by language, and a text's
probability is the sum over all languages, as its own isn't given when it is scored.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.common import staged, word_hashes

#: Languages that are counted apart; the rarest of the others share the last place.
LANGUAGES = 5

#: Words at most that tasks know by heart; the others are looked up by a join.
COMMON_WORDS = 1 << 18

#: Passes over the distinct words that fit the pieces' probabilities.
PASSES = 3

#: What the model expects of the end of a text before it has seen any.
END_SHARE = 0.01

WORD_AT = re.compile(rb"[^\x20\x09-\x0D]+")
STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Pieces:
    """A subword vocabulary, ready to be found in words: hashes of all beginnings of pieces, and the piece that each is.

    `log_p` has a row per piece and a column per language.
    """

    hashes: np.ndarray
    piece: np.ndarray
    log_p: np.ndarray
    longest: int


def read_pieces(name: str = "piece_bpe_32k.model", folder: str | None = None) -> list[bytes]:
    """The pieces of a vocabulary file in `folder`, which defaults to TOKENIZER_DIR, in the file's order, frequent first.

    All single bytes are added, so that every word can be cut. A piece that begins a word begins with a space.
    """
    import sentencepiece

    file = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    ids = [i for i in range(file.get_piece_size()) if not (file.is_control(i) or file.is_unknown(i) or file.is_byte(i))]
    found = [file.id_to_piece(i).replace("▁", " ").encode() for i in ids]
    return list(dict.fromkeys([p for p in found if b" " not in p[1:]] + [bytes([i]) for i in range(256)]))


def as_pieces(pieces: list[bytes]) -> Pieces:
    """`pieces` with first probabilities that fall with their rank."""
    known: dict[int, int] = {}
    for number, piece in enumerate(pieces):
        h = 0
        for i, byte in enumerate(piece):
            h = (h * int(STEP) + byte + 1) % (1 << 64)
            known[h] = number if i == len(piece) - 1 else known.get(h, -1)
    hashes = np.array(sorted(known), dtype=np.uint64)
    falling = 1 / (np.arange(len(pieces)) + 100)
    log_p = np.repeat(np.log(falling / falling.sum())[:, None], LANGUAGES, axis=1)
    return Pieces(hashes, np.array([known[int(h)] for h in hashes]), log_p, max(map(len, pieces)))


def lattice(words: list[bytes], pieces: Pieces) -> tuple[np.ndarray, ...]:
    """All pieces within `words`: where each begins and ends among the words' nodes, its number, and the place it ends at.

    A word has a node before and after each byte. Arcs are sorted by place and end.
    """
    raw = np.frombuffer(b"".join(words), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    size = np.array([len(w) for w in words])
    word, end = np.repeat(np.arange(len(words)), size), np.repeat(np.cumsum(size), size)
    maybe = np.zeros(1 << 22, dtype=bool)
    maybe[pieces.hashes >> np.uint64(42)] = True
    at, h, found = np.arange(len(raw)), np.zeros(len(raw), np.uint64), []
    for length in range(1, pieces.longest + 1):
        inside = at + length <= end[at]
        at, h = at[inside], h[inside]
        h = h * STEP + raw[at + length - 1]
        hit = maybe[h >> np.uint64(42)]
        at, h = at[hit], h[hit]
        k = np.minimum(np.searchsorted(pieces.hashes, h), len(pieces.hashes) - 1)
        hit = pieces.hashes[k] == h
        at, h, number = at[hit], h[hit], pieces.piece[k[hit]]
        whole = number >= 0
        found.append((at[whole], number[whole], np.full(whole.sum(), length)))
        if not len(at):
            break
    at, number, length = (np.concatenate(x) for x in zip(*found))
    begin = at + word[at]
    place = at + length - (end - size[word])[at]
    order = np.argsort(place * (len(raw) + len(words)) + begin + length, kind="stable")
    return begin[order], (begin + length)[order], number[order], place[order]


def word_log_p(words: list[bytes], pieces: Pieces, used: np.ndarray | None = None,
               held: np.ndarray | None = None) -> np.ndarray:
    """The natural log of each word's likelihood in each language, over all ways to cut it. `words` begin with a space.

    If given, `used` gets how often each piece is expected to be used in each language by the words that `held` marks there.
    """
    if not words:
        return np.zeros((0, LANGUAGES))
    begin, end, number, place = lattice(words, pieces)
    last = np.cumsum([len(w) + 1 for w in words]) - 1
    total = np.zeros((last[-1] + 1, LANGUAGES))
    steps = np.flatnonzero(np.diff(place, prepend=0, append=place[-1] + 1))
    score = pieces.log_p[number]
    for a, b in zip(steps, steps[1:]):
        ways = total[begin[a:b]] + score[a:b]
        new = np.diff(end[a:b], prepend=-1) > 0
        first = np.flatnonzero(new)
        most = np.maximum.reduceat(ways, first, axis=0)
        ways = np.exp(ways - most[np.cumsum(new) - 1])
        total[end[a:b][first]] = most + np.log(np.add.reduceat(ways, first, axis=0))
    if used is not None:
        share = np.zeros(total.shape)
        share[last] = held
        flat = share.reshape(-1)
        part = np.exp(total[begin] + score - total[end])
        for a, b in zip(steps[-2::-1], steps[:0:-1]):
            part[a:b] *= share[end[a:b]]
            np.add.at(flat, (begin[a:b, None] * LANGUAGES + np.arange(LANGUAGES)).ravel(), part[a:b].ravel())
        for i in range(LANGUAGES):
            used[:, i] += np.bincount(number, weights=part[:, i], minlength=len(used))
    return total[last]


def count_words(docs: DataFrame) -> DataFrame:
    """All distinct words of `docs` (language, text): hash, word, and n_0, n_1, ...: how often training texts of each
    language hold it. Texts without a language are not for training."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = [(t.as_py() or "").encode("utf-8", "replace") for t in batch.column("text")]
            language = batch.column("language").fill_null(LANGUAGES).to_numpy()
            begin = 0
            while begin < len(whole):  # texts of some megabytes at a time
                end, size = begin, 0
                while end < len(whole) and (end == begin or size + len(whole[end]) < 1 << 23):
                    size += len(whole[end])
                    end += 1
                text = b"\n".join(whole[begin:end]).lower()
                h, place = word_hashes(text)
                starts = np.cumsum([0] + [len(t) + 1 for t in whole[begin:end - 1]])
                own = language[begin:end][np.searchsorted(starts, place, side="right") - 1]
                known, first, at = np.unique(h, return_index=True, return_inverse=True)
                n = np.bincount(at * (LANGUAGES + 1) + own, minlength=len(known) * (LANGUAGES + 1)).reshape(
                    -1, LANGUAGES + 1)
                words = [WORD_AT.match(text, p)[0].decode() for p in place[first].tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(known.view(np.int64)), pa.array(words, pa.string()), *[pa.array(n[:, i]) for i in range(LANGUAGES)]],
                    ["hash", "word", *names])
                begin = end

    names = [f"n_{i}" for i in range(LANGUAGES)]
    found = docs.select("language", "text").mapInArrow(
        count, "hash long, word string, " + ", ".join(f"{n} long" for n in names))
    return found.groupBy("hash").agg(F.min("word").alias("word"), *[F.sum(n).alias(n) for n in names])


def fit_pieces(words: DataFrame, pieces: Pieces, passes: int = PASSES) -> Pieces:
    """Fit the pieces' probabilities by expectation maximisation to `words` (word, n_0, n_1, ...).

    Each word counts once in each language that holds it. A language with few words leans on all languages together.
    """
    names = [f"n_{i}" for i in range(LANGUAGES)]
    for _ in range(passes):
        def expect(batches: Iterator[pd.DataFrame], now: Pieces = pieces) -> Iterator[pd.DataFrame]:
            used = np.zeros(now.log_p.shape)
            for batch in batches:
                word_log_p([b" " + w.encode() for w in batch["word"]], now, used, batch[names].to_numpy() > 0)
            piece = np.flatnonzero(used.any(axis=1))
            yield pd.DataFrame({"piece": piece} | {n: used[piece, i] for i, n in enumerate(names)})

        found = words.select("word", *names).mapInPandas(expect, "piece int, " + ", ".join(f"{n} double" for n in names))
        n = np.zeros(pieces.log_p.shape)
        for row in found.groupBy("piece").agg(*[F.sum(c) for c in names]).collect():  # a row per piece at most
            n[row[0]] = row[1:]
        general = n.sum(axis=1, keepdims=True) + 0.01
        n += 100 * general / general.sum()
        pieces = Pieces(pieces.hashes, pieces.piece, np.log(n / n.sum(axis=0)), pieces.longest)
    return pieces


@dataclass(frozen=True)
class Totals:
    """Tokens, distinct tokens and discount of all training texts (first) and of those of each language; texts of each."""

    tokens: np.ndarray
    distinct: np.ndarray
    discount: np.ndarray
    texts: np.ndarray

    def log_p(self, counts: np.ndarray, spelled: np.ndarray) -> np.ndarray:
        """log10 of each token's probability in each language, from its counts and how likely its spelling is there."""
        def blend(n: np.ndarray, i: int, rest: np.ndarray) -> np.ndarray:
            spare = self.discount[i] * self.distinct[i] + 1
            return (np.maximum(n - self.discount[i], 0) + spare * rest) / (self.tokens[i] + 1)

        everywhere = counts.sum(axis=1)
        return np.log10(np.stack([blend(counts[:, i], i + 1, blend(everywhere, 0, spelled[:, i])) for i in range(LANGUAGES)],
                                 axis=1))


def count_totals(words: DataFrame, texts: np.ndarray) -> Totals:
    """Totals of `words` (n_0, n_1, ...) and of the end of each training text; `texts` counts them by language."""
    n = [F.expr(" + ".join(f"n_{i}" for i in range(LANGUAGES))), *[F.col(f"n_{i}") for i in range(LANGUAGES)]]
    row = words.agg(*[F.coalesce(f, F.lit(0)) for c in n for f in (
        F.sum(c), F.count_if(c > 0), F.count_if(c == 1), F.count_if(c == 2))]).first()
    tokens, distinct, once, twice = np.array(row, dtype=float).reshape(-1, 4).T
    ends = np.append(texts.sum(), texts)
    return Totals(tokens + ends, distinct + (ends > 0), np.where(once > 0, once / np.maximum(once + 2 * twice, 1), 0.5), texts)


def score_words(words: DataFrame, pieces: Pieces, totals: Totals) -> DataFrame:
    """hash, n (all training texts) and log_p (log10 of the probability in each language) for each of `words`."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = batch[[f"n_{i}" for i in range(LANGUAGES)]].to_numpy()
            spelled = np.exp(np.maximum(word_log_p([b" " + w.encode() for w in batch["word"]], pieces), -600))
            yield pd.DataFrame({"hash": batch["hash"], "n": counts.sum(axis=1),
                                "log_p": list(totals.log_p(counts, (1 - END_SHARE) * spelled).astype(np.float32))})

    return words.mapInPandas(score, "hash long, n long, log_p array<float>")


def base_log_p(n: np.ndarray, totals: Totals) -> np.ndarray:
    """log10 of tokens' probabilities by their counts alone, half an occurrence added to each."""
    return np.log10((n + 0.5) / (totals.tokens[0] + 0.5 * (totals.distinct[0] + 1)))


def add_up_common(docs: DataFrame, common: DataFrame, totals: Totals) -> DataFrame:
    """For each text: doc_id, n_tokens, sums over the tokens that `common` has (n_known, base, log_p), and the others.

    `common` (hash, n, log_p) is collected. `others` are the hashes of all other tokens, and `times` how often each occurs.
    """
    known = common.orderBy("hash").toArrow()
    log_p = np.array(known["log_p"].to_pylist(), dtype=np.float64).reshape(-1, LANGUAGES)
    tables = docs.sparkSession.sparkContext.broadcast(
        (known["hash"].to_numpy().view(np.uint64), known["n"].to_numpy(), log_p))
    ends = totals.texts.sum()
    end = totals.log_p(totals.texts[None, :], np.full((1, LANGUAGES), END_SHARE))[0]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, n, log_p = tables.value
        order = np.argsort(hashes)
        hashes, n, log_p = hashes[order], n[order], log_p[order]
        figures = np.column_stack([n > 0, base_log_p(n, totals), log_p])
        for batch in batches:
            sums, length, others, times = [], [], [], []
            for text in batch.column("text"):
                words, count = np.unique(word_hashes((text.as_py() or "").encode("utf-8", "replace"))[0], return_counts=True)
                at = np.minimum(np.searchsorted(hashes, words), max(len(hashes) - 1, 0))
                hit = hashes[at] == words if len(hashes) else np.zeros(len(words), dtype=bool)
                sums.append(count[hit] @ figures[at[hit]])
                length.append(count.sum() + 1)
                others.append(words[~hit].view(np.int64))
                times.append(count[~hit])
            sums = np.array(sums).reshape(-1, LANGUAGES + 2) + np.array([ends > 0, base_log_p(ends, totals), *end])
            lists = pa.array(np.cumsum([0] + [len(o) for o in others]).astype(np.int32))
            fixed = pa.array(np.arange(len(sums) + 1, dtype=np.int32) * LANGUAGES)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(length, pa.int64()), pa.array(sums[:, 0].astype(np.int64)),
                 pa.array(sums[:, 1]), pa.ListArray.from_arrays(fixed, pa.array(sums[:, 2:].ravel())),
                 pa.ListArray.from_arrays(lists, pa.array(np.concatenate(others or [np.zeros(0)]).astype(np.int64))),
                 pa.ListArray.from_arrays(lists, pa.array(np.concatenate(times or [np.zeros(0)]).astype(np.int32)))],
                ["doc_id", "n_tokens", "n_known", "base", "log_p", "others", "times"])

    return docs.select("doc_id", "text").mapInArrow(
        add_up, "doc_id long, n_tokens long, n_known long, base double, log_p array<double>, others array<long>, times array<int>")


def held_out(doc_id: Column) -> Column:
    """Documents that the model doesn't learn from: a fifth, by a checksum of the id. Rows without an id are learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 1, F.lit(False))


def score_documents(docs: DataFrame, pieces: list[bytes], language: str | None = "lang") -> DataFrame:
    """Score every row of `docs` (doc_id, text), learning from those that aren't held out.

    Returns doc_id, held_out, n_tokens (words and the text's end), n_known (tokens that training texts hold), train_tokens,
    base_score (log10 probability by word counts alone) and score (that of the model). Words are told apart by 64-bit
    hashes. NULL texts are empty; repeated rows are texts of their own. `language` names the column by which training
    texts are told apart, if any; a text that is scored doesn't need one.
    """
    label = F.lit("") if language is None else F.coalesce(F.col(language).cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", label.alias("label"),
                       held_out(F.col("doc_id")).alias("held_out"))
    by_label = docs.where("NOT held_out").groupBy("label").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "label")
    top = by_label.limit(LANGUAGES - 1).collect()
    place = F.lit(LANGUAGES - 1)
    for i, row in enumerate(top):
        place = F.when(F.col("label") == row.label, i).otherwise(place)
    docs = docs.withColumn("language", F.when(~F.col("held_out"), place).cast("int"))
    texts = np.zeros(LANGUAGES)
    for row in docs.where("language IS NOT NULL").groupBy("language").count().collect():
        texts[row.language] = row["count"]

    words = staged(count_words(docs))
    totals = count_totals(words, texts)
    seen = " + ".join(f"n_{i}" for i in range(LANGUAGES))
    fitted = fit_pieces(words.where(f"{seen} > 0"), as_pieces(pieces))
    scored = staged(score_words(words, fitted, totals))

    # The lowest count at which all words of that count or more fit the table.
    level = F.floor(F.log2("n") * 8)
    sizes = sorted(scored.where("n > 0").groupBy(level.alias("level")).count().collect(), reverse=True)
    fitting = [row.level for row, size in zip(sizes, np.cumsum([row["count"] for row in sizes])) if size <= COMMON_WORDS]
    is_common = F.coalesce((F.col("n") > 0) & (level >= (fitting[-1] if fitting else 1 << 10)), F.lit(False))
    found = staged(add_up_common(docs, scored.where(is_common), totals).withColumn("row", F.monotonically_increasing_id()))

    rare = found.select("row", F.explode(F.arrays_zip("others", "times")).alias("_w")).select(
        "row", F.col("_w.others").alias("hash"), F.col("_w.times").alias("times"))
    base = F.log10((F.col("n") + 0.5) / F.lit(float(totals.tokens[0] + 0.5 * (totals.distinct[0] + 1))))
    more = rare.join(scored.where(~is_common), "hash").groupBy("row").agg(
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("more_known"), F.sum(base * F.col("times")).alias("more_base"),
        *[F.sum(F.col("log_p")[i] * F.col("times")).alias(f"more_{i}") for i in range(LANGUAGES)])
    prior = np.log10((texts + 1) / (texts + 1).sum())
    each = F.array(*[F.col("log_p")[i] + F.coalesce(f"more_{i}", F.lit(0)) + float(prior[i]) for i in range(LANGUAGES)])
    best = F.array_max("each")
    total = best + F.log10(F.aggregate("each", F.lit(0.0), lambda s, x: s + F.pow(F.lit(10.0), x - best)))
    return found.join(more, "row", "left").withColumn("each", each).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.coalesce("more_known", F.lit(0))).alias("n_known"),
        F.lit(int(totals.tokens[0])).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("more_base", F.lit(0))).alias("base_score"), total.alias("score"))


def document_likelihoods(spark: SparkSession, tables: str) -> DataFrame:
    """How likely every document is, by a model learnt from four fifths of them."""
    return score_documents(spark.read.parquet(f"{tables}/documents.parquet"), read_pieces())
