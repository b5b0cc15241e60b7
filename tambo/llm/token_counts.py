"""Count the tokens of whole texts under a byte-level BPE vocabulary, by merging many pre-tokens at once.

A batch's distinct pre-tokens lie one after another in flat arrays. In every round each pre-token merges its
lowest-ranked pair of symbols, all pre-tokens at the same time, until none has a pair left. What survives is counted.
"""

from __future__ import annotations

import functools
import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.words import REMEMBERED, SPACED, UNCOMMON, read_tokenizer, special_tokens, tokenizer

def byte_names() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    names = {b: chr(b) for b in own}
    for b in range(256):
        names.setdefault(b, chr(256 + len(names) - len(own)))
    return [names[b] for b in range(256)]


class Merges:
    """The merges of a vocabulary as arrays: pairs of symbols in ascending order, their ranks and results."""

    def __init__(self, vocabulary: dict):
        ids = vocabulary["model"]["vocab"]
        pairs = [m if isinstance(m, list) else m.split(" ") for m in vocabulary["model"]["merges"]]
        self.symbols = np.array([ids[c] for c in byte_names()], dtype=np.int64)
        self.width = max(ids.values()) + 1
        keys = np.array([ids[a] * self.width + ids[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order
        self.results = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)  # by rank

    def surviving(self, pieces: list[bytes]) -> np.ndarray:
        """How many symbols are left of each non-empty piece after all merges."""
        counts = np.array([len(p) for p in pieces], dtype=np.int64)
        symbol = self.symbols[np.frombuffer(b"".join(pieces), dtype=np.uint8)]
        piece = np.repeat(np.arange(len(pieces)), counts)
        none = len(self.ranks)
        while len(symbol) > 1:
            key = symbol[:-1] * self.width + symbol[1:]
            at = np.minimum(np.searchsorted(self.keys, key), none - 1)
            rank = np.where((self.keys[at] == key) & (piece[:-1] == piece[1:]), self.ranks[at], none)
            begins = np.flatnonzero(np.concatenate(([True], piece[1:] != piece[:-1])))
            lowest = np.minimum.reduceat(np.append(rank, none), begins)
            sizes = np.diff(np.append(begins, len(piece)))
            merge = (rank == np.repeat(lowest, sizes)[:-1]) & (rank < none)
            # In a run such as "aaaa" pairs overlap: take every second one, from the left.
            index = np.arange(len(merge))
            run = np.maximum.accumulate(np.where(merge, -1, index))
            merge &= (index - run) % 2 == 1
            symbol[:-1][merge] = self.results[rank[merge]]
            keep = np.append(True, ~merge) & np.repeat(lowest < none, sizes)
            np.subtract.at(counts, piece[1:][merge], 1)
            symbol, piece = symbol[keep], piece[keep]
        return counts


@functools.lru_cache(maxsize=4)
def remembered(tokenizer_json: str) -> tuple[Merges, dict[str, int]]:
    """The merges of a vocabulary, and the pre-tokens that this Python process has counted."""
    return Merges(json.loads(tokenizer_json)), {}


def pre_tokens(text: str, tokenizer_json: str) -> list[str]:
    """Split a text without special tokens; one with uncommon characters by the tokenizer's own classes."""
    if UNCOMMON(text):
        return [text[a:b] for _, (a, b) in tokenizer(tokenizer_json).pre_tokenizer.pre_tokenize_str(text)]
    return SPACED.findall(text)


def text_tokens(texts: list[str], tokenizer_json: str) -> Iterator[int]:
    """The number of tokens of each text; a special token inside a text counts as one."""
    (merges, known), special = remembered(tokenizer_json), special_tokens(tokenizer_json)
    for begin in range(0, len(texts), 500):
        parts = [special.split(t) for t in texts[begin:begin + 500]]
        split = [[w for p in ps for w in pre_tokens(p, tokenizer_json)] if len(ps) > 1 else
                 pre_tokens(ps[0], tokenizer_json) for ps in parts]
        words = set().union(*split)
        new = [w for w in words if w not in known]
        if len(known) + len(new) > REMEMBERED:
            known.clear()
            new = list(words)
        if new:
            known.update(zip(new, merges.surviving([w.encode() for w in new]).tolist()))
        for found, ps in zip(split, parts):
            yield sum(map(known.__getitem__, found)) + len(ps) - 1


def token_count(text: Column, tokenizer_json: str) -> Column:
    """Number of tokens of each text, with no tokens added; NULL counts as empty."""

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield pd.Series(list(text_tokens(batch.tolist(), tokenizer_json)), dtype="int64")

    return F.pandas_udf(count, "long")(F.coalesce(text, F.lit("")))


def count_tokens(docs: DataFrame, tokenizer_json: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) of each row of `docs` (doc_id, text).

    NULL text is empty: no bytes, no tokens. Repeated rows each give a row; other columns are ignored.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), tokenizer_json).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and which exceed 512 tokens."""
    return count_tokens(spark.read.parquet(f"{tables}/documents.parquet"), read_tokenizer("byte_bpe_50k.json"))
