"""Score texts for toxicity with a linear classifier over character n-grams.

A feature is an n-gram of a word, hashed into a fixed number of slots; its value is the number of distinct words of
the text that hold it. Features are scaled by naive Bayes log-count ratios, which say how much more often an n-gram
occurs in toxic texts, and a logistic regression learns their weights. As the model is linear, a word always adds the
same to a text's score, so each word is worked out once.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.llm.common import WORD
from tambo.llm.words import REMEMBERED

SLOTS = 1 << 20

#: Labelled rows that the classifier is fitted on at most, by one task.
TRAINING_ROWS = 5_000


def distinct_words(text: str) -> set[str]:
    return set(re.findall(WORD, text.lower()))


def n_grams(words: list[str], shortest: int = 3, longest: int = 5) -> tuple[np.ndarray, np.ndarray]:
    """All character n-grams of many words, their ends marked by a space: the word's number and the n-gram's slot."""
    codes = np.frombuffer("".join([f" {w} " for w in words]).encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    word = np.repeat(np.arange(len(words), dtype=np.int32), [len(w) + 2 for w in words])
    h, owners, slots = np.zeros(len(codes), np.uint64), [], []
    for n in range(1, longest + 1):
        h = (h[:len(codes) - n + 1] + codes[n - 1:]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(29)
        if n >= shortest:
            inside = word[:len(h)] == word[n - 1:]
            owners.append(word[:len(h)][inside])
            slots.append((h[inside] % np.uint64(SLOTS)).astype(np.int32))
    return np.concatenate(owners), np.concatenate(slots)


def fit(texts: list[str], toxic: np.ndarray, rounds: int = 80, rarest: int = 3) -> tuple[np.ndarray, float]:
    """Weights per slot, naive Bayes ratios included, and the bias; `toxic` holds 0 or 1 for each text.

    N-grams of fewer than `rarest` words of the sample are left out. Labels of one class only, or none, give every
    text the same score.
    """
    share = float(np.clip(toxic.mean(), 0.001, 0.999)) if len(toxic) else 0.001
    out, bias = np.zeros(SLOTS), np.log(share / (1 - share))
    numbers: dict[str, int] = {}
    held = [[numbers.setdefault(w, len(numbers)) for w in distinct_words(t)] for t in texts]
    if not numbers or toxic.min() == toxic.max():
        return out, bias
    doc, word = np.repeat(np.arange(len(held)), [len(h) for h in held]), np.concatenate([np.array(h, int) for h in held])
    owner, slot = n_grams(list(numbers))
    common = np.bincount(slot, minlength=SLOTS)[slot] >= rarest
    used, column = np.unique(slot[common], return_inverse=True)
    owner = owner[common]

    def per_slot(of_doc: np.ndarray) -> np.ndarray:
        """Sum a figure of each text over the words that hold each n-gram."""
        of_word = np.bincount(word, weights=of_doc[doc], minlength=len(numbers))
        return np.bincount(column, weights=of_word[owner], minlength=len(used))

    yes, no = per_slot(toxic.astype(float)) + 1, per_slot(1.0 - toxic) + 1
    ratio = np.log(yes / yes.sum()) - np.log(no / no.sum())
    weight, first, second = (np.zeros(len(used) + 1) for _ in range(3))
    weight[-1] = bias
    for step in range(1, rounds + 1):  # logistic regression by gradient descent with a step size per weight (Adam)
        of_word = np.bincount(owner, weights=(weight[:-1] * ratio)[column], minlength=len(numbers))
        score = np.bincount(doc, weights=of_word[word], minlength=len(texts)) + weight[-1]
        error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - toxic) / len(texts)
        slope = np.append(per_slot(error) * ratio + 0.01 * weight[:-1], error.sum())
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        weight -= 0.03 * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.99 ** step)) + 1e-6)
    out[used] = weight[:-1] * ratio
    return out, float(weight[-1])


def text_scores(texts: list[str], weights: np.ndarray, bias: float, known: dict[str, float]) -> np.ndarray:
    """The probability of being toxic for each text; `known` remembers what each word adds."""
    words = [distinct_words(t) for t in texts]
    new = [w for w in set().union(*words) if w not in known]
    if len(known) + len(new) > REMEMBERED:
        known.clear()
        new = list(set().union(*words))
    if new:
        owner, slot = n_grams(new)
        known.update(zip(new, np.bincount(owner, weights=weights[slot], minlength=len(new)).tolist()))
    total = np.array([math.fsum(map(known.__getitem__, w)) for w in words]) + bias
    return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def toxicity_score(text: Column, weights: np.ndarray, bias: float) -> Column:
    """How likely each text is toxic, from 0 to 1. NULL counts as empty."""
    used = np.flatnonzero(weights)
    packed = used.astype(np.int32), weights[used].astype(np.float32)

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        weights, known = np.zeros(SLOTS), {}
        weights[packed[0]] = packed[1]
        for batch in batches:
            texts = batch.tolist()
            yield pd.Series(np.concatenate([text_scores(texts[i:i + 500], weights, bias, known)
                                            for i in range(0, len(texts), 500)] or [np.zeros(0)]))

    return F.pandas_udf(score, "double")(F.coalesce(text, F.lit("")))


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are kept for judging the classifier: a third, by a checksum of the id."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, float]:
    """Fit on at most `rows` labelled documents outside the held-out third, drawn by a hash of the id.

    Rows with a NULL label, and texts that are NULL, are left out. `labels` has doc_id and toxic. One task fits the
    classifier, so that Spark's driver gets the weights but never the texts.
    """
    def fit_sample(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sample = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic": []}), *batches]).sort_values(
            ["doc_id", "text", "toxic"])
        weights, bias = fit(sample["text"].tolist(), sample["toxic"].to_numpy(dtype=np.int64))
        used = np.flatnonzero(weights)
        yield pd.DataFrame({"slot": np.append(used, SLOTS), "weight": np.append(weights[used], bias)})

    drawn = (labels.where(F.col("toxic").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic")
             .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(rows))
    sample = docs.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(drawn), "doc_id")
    found = sample.select("doc_id", "text", "toxic").repartition(1).mapInPandas(fit_sample, "slot int, weight double").toArrow()
    if not len(found):  # no rows at all: nothing ran
        return fit([], np.zeros(0, dtype=np.int64))
    weights = np.zeros(SLOTS + 1)
    weights[found["slot"].to_numpy()] = found["weight"].to_numpy()
    return weights[:SLOTS], float(weights[SLOTS])


def score_documents(docs: DataFrame, weights: np.ndarray, bias: float, threshold: float = 0.7) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from `threshold` on) for every row of `docs` (doc_id, text)."""
    return (docs.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                        toxicity_score(F.col("text"), weights, bias).alias("score"))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))


def toxic_documents(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score for every document, learnt from the labelled ones."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    return score_documents(docs, *train(docs, spark.read.parquet(f"{tables}/labels.parquet")))
