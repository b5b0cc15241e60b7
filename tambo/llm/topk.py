"""Exact top-k inner products by reading sorted component lists, without looking rows up.

In a block of rows every component is a sorted list. It is read from the end that helps a query's sign. A row's score
lies between two bounds: where its component has been read it counts as it is, elsewhere the reading frontier is the
most and the list's far end the least it can add. Once the k-th best lower bound beats the upper bound of all other
rows these are out, and the few that remain get their exact scores.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Rows and queries that meet in one task at a time.
ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 4096, 1024

#: Parts of the lists after which the bounds are compared.
DEPTHS = (0.5, 0.8, 1.0)


def as_matrix(vectors: pd.Series, width: int) -> np.ndarray:
    """Integer vectors as rows; shorter ones end in zeros."""
    out = np.zeros((len(vectors), width), dtype=np.int64)
    for i, v in enumerate(vectors):
        out[i, :len(v)] = v
    return out


def best_rows(ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> pd.DataFrame:
    """The k best-scoring rows of a block for each query, its own row left out, ties to the smaller id."""
    lists = np.sort(rows, axis=0)[::-1]
    n = len(rows)
    found, pending = [], np.arange(len(queries))
    for depth in DEPTHS:
        read = max(1, int(np.ceil(n * depth)))
        high, low = lists[read - 1], lists[n - read]
        gain, loss = np.maximum(queries[pending], 0).T.astype(float), np.minimum(queries[pending], 0).T.astype(float)
        upper = np.maximum(rows, high) @ gain + np.minimum(rows, low) @ loss
        lower = (np.where(rows >= high, rows, lists[-1]) @ gain + np.where(rows <= low, rows, lists[0]) @ loss)
        own = ids[:, None] == query_ids[pending][None, :]
        upper[own] = lower[own] = -np.inf
        kth = np.partition(lower, n - k, axis=0)[n - k] if n > k else np.full(len(pending), -np.inf)
        inside = (upper >= kth) & ~own
        ready = (inside.sum(axis=0) <= 8 * k) | (read == n)
        for q in np.flatnonzero(ready):
            rest = np.flatnonzero(inside[:, q])
            score = rows[rest] @ queries[pending[q]]
            best = np.lexsort((ids[rest], -score))[:k]
            found.append(pd.DataFrame({"query_id": query_ids[pending[q]], "vec_id": ids[rest][best],
                                       "score": score[best]}))
        pending = pending[~ready]
        if not len(pending):
            break
    return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")


def whole_vectors(table: DataFrame, scale: int = 256) -> DataFrame:
    """vec_id and the components times `scale`, rounded down. Vectors that are or hold NULL, NaN or infinity drop out."""
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))))
    return (table.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).where(finite)
            .groupBy("vec_id").agg(F.min(F.transform(x, lambda v: F.floor(v * scale))).alias("vector")))


def top_products(queries: DataFrame, rows: DataFrame, k: int) -> DataFrame:
    """For each query the k rows of highest inner product: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and vector (integers); a query skips the row of its own id. Shorter vectors count as
    ending in zeros. With fewer than k other rows all are returned; an empty table gives an empty result. Queries and
    rows meet block by block, so neither is ever held whole.
    """
    row_blocks = max(1, -(-rows.count() // ROWS_PER_BLOCK))
    query_blocks = max(1, -(-queries.count() // QUERIES_PER_BLOCK))

    def dealt(table: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return table.select("vec_id", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias(own),
                            F.explode(F.sequence(F.lit(0).cast("long"), F.lit(others - 1).cast("long"))).alias(other))

    def meet(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        width = max(left["vector"].map(len).max(), right["vector"].map(len).max())
        return best_rows(right["vec_id"].to_numpy(), as_matrix(right["vector"], width),
                         left["vec_id"].to_numpy(), as_matrix(left["vector"], width), k)

    asked = dealt(queries, "query_block", query_blocks, "row_block", row_blocks).groupBy("query_block", "row_block")
    stored = dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("query_block", "row_block")
    found = asked.cogroup(stored).applyInPandas(meet, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The five best matches among all embeddings for every fiftieth one."""
    vectors = whole_vectors(spark.read.parquet(f"{tables}/embeddings.parquet"))
    return top_products(vectors.where(F.col("vec_id") % 50 == 0), vectors, 5)
