"""The language model against plain sums over all cuts and plain word counts."""

import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tambo.llm import language_model as lm

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def test_words_sum_over_all_cuts():
    pieces = lm.as_pieces([b" a", b"ab", b" ab", b"b", b"abab", *[bytes([i]) for i in range(256) if i != 98]])
    spelled = {p: i for i, p in enumerate([b" a", b"ab", b" ab", b"b", b"abab", *[bytes([i]) for i in range(256) if i != 98]])}

    def cuts(word):
        return 1.0 if not word else sum(math.exp(pieces.log_p[spelled[word[:i]]][0]) * cuts(word[i:])
                                        for i in range(1, len(word) + 1) if word[:i] in spelled)

    words = [b" ababab", b" ", b" a", "  é".encode()[2:], b" babbabab"]
    used, held = np.zeros(pieces.log_p.shape), np.ones((len(words), lm.LANGUAGES))
    held[1:, 2] = 0
    assert np.exp(lm.word_log_p(words, pieces, used, held))[:, 1] == pytest.approx([cuts(w) for w in words])
    letters = np.array([len(p) for p in spelled])
    assert (letters @ used)[:3] == pytest.approx([sum(map(len, words))] * 2 + [7])  # every cut uses each letter once
    assert lm.word_log_p([b" " + b"x" * 5000], pieces)[0, 0] < -5000


@pytest.mark.parametrize("common", [lm.COMMON_WORDS, 50])
def test_scores(spark, tiny, monkeypatch, common):
    monkeypatch.setattr(lm, "COMMON_WORDS", common)
    # Made-up rows: NULLs, empty texts, repeats, capitals, other scripts, a long word.
    odd = [(9001, None, None), (9002, "", "en"), (None, "The THE the", "xx"), (9003, "日本語 \x1cx", None), (9003, "日本語", "q"),
           (9004, "ab" * 9000, "r")]
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text", "lang").union(
        spark.createDataFrame(odd, "doc_id long, text string, lang string")).withColumn("hash", F.lit("clash"))
    rows, counts = [], Counter()
    for i, text, *_ in docs.collect():
        out = i is not None and zlib.crc32(str(i).encode()) % 5 == 1
        tokens = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]
        rows.append((i, out, tokens))
        if not out:
            counts.update(tokens)
    n, v = sum(counts.values()), len(counts)
    want = sorted((i or 0, out, len(t), sum(w in counts for w in t), n,
                   round(sum(math.log10((counts[w] + 0.5) / (n + 0.5 * (v + 1))) for w in t), 4)) for i, out, t in rows)
    got = lm.score_documents(docs, lm.read_pieces()).collect()
    assert sorted((r.doc_id or 0, r.held_out, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(math.isfinite(r.score) and r.score < 0 for r in got)


def test_model_beats_word_counts_on_held_out_texts(spark, data_root):
    """Word counts alone leave each unseen word the same share, however many there are; so this takes enough texts."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet")
    row = lm.score_documents(docs, lm.read_pieces()).where("held_out").agg(
        F.sum("score").alias("score"), F.sum("base_score").alias("base"), F.sum("n_tokens").alias("n")).first()
    assert row.score > row.base


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert lm.score_documents(empty, lm.read_pieces(), language=None).count() == 0
