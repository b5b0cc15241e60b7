"""The documents that match a query's terms best, by exact integer scores.

Queries come in blocks. A block's terms form a compact vocabulary, and one pass over the texts keeps, for each document,
how often it holds each of them. What a term adds to a document's score, its impact, doesn't depend on the query. So
documents become tiles of impacts, queries a tile of zeros and ones, and their matrix product holds all scores.
Products run in float64; a tile has so few terms that no sum reaches 2^53, so every score is exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambo.llm.common import staged, word_hashes
from tambo.operators.mart import sequential_ids

#: Queries of a block; their texts are collected, and their terms sent to all tasks.
QUERIES_PER_BLOCK = 1_000

#: Documents and terms of a tile.
TILE_DOCS, TILE_TERMS = 1_024, 4_096

#: Terms are runs of ASCII letters and digits and of all characters outside ASCII.
PARTS = np.ones(256, dtype=bool)
PARTS[[*b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", *range(128, 256)]] = False


def terms(text: str | None) -> np.ndarray:
    """A 64-bit hash of each term of a text, repeats included, A-Z read as a-z."""
    return word_hashes((text or "").encode("utf-8", "replace"), PARTS)[0]


def held_terms(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """doc_id, n (terms of the text, with repeats), and `terms` and `counts`: places in the sorted `vocabulary` of those
    that the text holds, and how often. Documents without terms drop out."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = known.value
        for batch in batches:
            length, places, counts = [], [], []
            for text in batch.column("text"):
                found = terms(text.as_py())
                at = np.minimum(np.searchsorted(vocabulary, found), len(vocabulary) - 1)
                place, n = np.unique(at[vocabulary[at] == found], return_counts=True)
                length.append(len(found))
                places.append(place)
                counts.append(n)
            ends = pa.array(np.cumsum([0] + [len(p) for p in places]).astype(np.int32))
            lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(x or [np.zeros(0)]).astype(np.int32)))
                     for x in (places, counts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(length, pa.int64()), *lists],
                                             ["doc_id", "n", "terms", "counts"])

    return docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0")


def term_weights(held: DataFrame, size: int, n_docs: int) -> np.ndarray:
    """How much each of `size` vocabulary terms weighs: the more, the fewer documents hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], ["term", "n"])

    found = held.select("terms").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect()
    holding = np.zeros(size)
    for term, n in found:
        holding[term] = n
    return np.floor(1000 * np.log((2 * n_docs + 2) / (2 * holding + 1))).astype(np.int64)


def best_of(doc: np.ndarray, query: np.ndarray, score: np.ndarray, k: int) -> np.ndarray:
    """Which entries are among the k best of their query, ties to the smaller doc_id."""
    order = np.lexsort((doc, -score, query))
    start = np.searchsorted(query[order], query[order])
    return order[np.arange(len(order)) - start < k]


def rank_block(held: DataFrame, wanted: np.ndarray, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """query (its row in `wanted`), doc_id and score of the k best documents that each task finds for each query.

    `wanted` has a row per query and a column per vocabulary term: 1 where the query has the term.
    """
    tables = held.sparkSession.sparkContext.broadcast((wanted, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = tables.value
        best = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))  # doc_id, query, score
        least = np.ones(len(wanted), dtype=np.int64)  # what a document must reach to be among the best so far
        # A term adds less than its weight times a million.
        width = int(min(TILE_TERMS, 2 ** 53 // (max(int(weights.max()), 1) * 1_000_000)))
        for batch in batches:
            for begin in range(0, len(batch), TILE_DOCS):
                tile = batch.slice(begin, TILE_DOCS)
                ids, n = (tile.column(c).to_numpy() for c in ("doc_id", "n"))
                row = np.repeat(np.arange(len(tile)), tile.column("terms").value_lengths().to_numpy())
                term, tf = (tile.column(c).flatten().to_numpy().astype(np.int64) for c in ("terms", "counts"))
                norm = 100 - 90 + 90 * n * n_docs // n_terms
                impact = weights[term] * (1_000_000_000 * tf // (1_000 * tf + 8 * norm[row]))
                score = np.zeros((len(tile), len(wanted)), dtype=np.int64)
                for first in range(0, len(weights), width):
                    inside = (term >= first) & (term < first + width)
                    impacts = np.zeros((len(tile), min(width, len(weights) - first)))
                    impacts[row[inside], term[inside] - first] = impact[inside]
                    score += (impacts @ wanted[:, first:first + width].T.astype(float)).astype(np.int64)
                if len(tile) > k:
                    least = np.maximum(least, np.partition(score, len(tile) - k, axis=0)[len(tile) - k])
                doc, query = np.nonzero(score >= least)
                best = tuple(np.concatenate(x) for x in zip(best, (ids[doc], query, score[doc, query])))
                keep = best_of(*best, k)
                best = tuple(x[keep] for x in best)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in best], ["doc_id", "query", "score"])

    return held.mapInArrow(search, "doc_id long, query long, score long")


def ranked_documents(queries: DataFrame, docs: DataFrame, k: int = 10) -> DataFrame:
    """For each query (item_id, text) its k best documents (doc_id, text): item_id, rank (from 1), doc_id, score.

    Documents that score 0 are left out, so a query may have fewer or none. Equal scores rank by doc_id. NULL and empty
    texts have no terms. Rows without an item_id or doc_id drop out. Rows that repeat an item_id make one query of all
    their terms; rows that repeat a doc_id are documents of their own. Each thousand queries take a pass over the texts.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    queries = queries.where("item_id IS NOT NULL").select("item_id", "text")
    numbers = staged(sequential_ids(queries.select("item_id").distinct(), ["item_id"], "number"))
    found = []
    for first in range(0, numbers.count(), QUERIES_PER_BLOCK):
        block = numbers.where(F.col("number").between(first + 1, first + QUERIES_PER_BLOCK))
        rows = queries.join(F.broadcast(block), "item_id").select("number", "text").collect()
        own = [(r.number - first - 1, np.unique(terms(r.text))) for r in rows]
        vocabulary = np.unique(np.concatenate([t for _, t in own]))
        if not len(vocabulary):
            continue
        wanted = np.zeros((QUERIES_PER_BLOCK, len(vocabulary)), dtype=np.int8)
        for query, its in own:
            wanted[query, np.searchsorted(vocabulary, its)] = 1
        held = staged(held_terms(docs, vocabulary))
        n_docs, n_terms = held.agg(F.count("*"), F.sum("n")).first()
        if not n_docs:
            continue
        wanted = wanted[:max(q for q, _ in own) + 1]
        best = rank_block(held, wanted, term_weights(held, len(vocabulary), n_docs), n_docs, n_terms, k)
        found.append(best.join(F.broadcast(block), F.col("query") + first + 1 == F.col("number")).select(
            "item_id", "doc_id", "score"))
    if not found:
        return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return every.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, tables: str) -> DataFrame:
    """The ten best-matching documents for every benchmark item."""
    return ranked_documents(*(spark.read.parquet(f"{tables}/{t}.parquet") for t in ("benchmark", "documents")))
