"""Lexical search and the tree of conversations against plain versions, on small tables and made-up rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from tambo.llm import conversation_tree, lexical_search

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def term_list(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(items, docs, k):
    held = [(i, Counter(term_list(t))) for i, t in docs if i is not None]
    held = [(i, c) for i, c in held if c]
    n_docs, n_terms = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(term_list(text))
    out = []
    for item, terms in wanted.items():
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n_docs // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                        * (1000000000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if t in c)
            scores += [(-score, i)] * (score > 0)
        out += [(item, n, i, -s) for n, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


@pytest.mark.parametrize("tile", [(1_024, 4_096, 1_000), (7, 5, 3)])
def test_ranking_equals_scoring_every_document(spark, tiny, monkeypatch, tile):
    for name, value in zip(("TILE_DOCS", "TILE_TERMS", "QUERIES_PER_BLOCK"), tile):
        monkeypatch.setattr(lexical_search, name, value)
    items, docs = (spark.read.parquet(f"{tiny}/{t}.parquet").select(c, "text").limit(n)
                   for t, c, n in (("benchmark", "item_id", 10), ("documents", "doc_id", 10_000)))
    # Made-up rows: NULLs, no terms, ties, repeats, other scripts.
    items = items.union(spark.createDataFrame(
        [(900, None), (901, "?!"), (None, "a"), (902, "Café_日本語 x1"), (903, "tie"), (903, "café")], "item_id long, text string"))
    docs = docs.union(spark.createDataFrame(
        [(None, "tie"), (9000, None), (9001, " ."), (9002, "CAFé 日本語")] + [(9100 - i, "Tie, tie") for i in range(15)]
        + [(9100, "Tie, tie")], "doc_id long, text string"))
    got = lexical_search.ranked_documents(items, docs).collect()
    assert sorted(map(tuple, got)) == plain_ranking(items.collect(), docs.collect(), 10)
    assert lexical_search.ranked_documents(items.limit(0), docs).count() == 0
    assert lexical_search.ranked_documents(items, docs.limit(0)).count() == 0


def test_list_rank_of_a_scattered_list(spark, monkeypatch):
    """Neighbours in the list have unrelated ids, and each task holds few of them."""
    monkeypatch.setattr(conversation_tree, "ARCS_PER_TASK", 100)
    ids = np.random.default_rng(1).permutation(700)
    rows = [(int(a), int(b), 1, int(a)) for a, b in zip(ids, [*ids[1:], -1])]
    got = conversation_tree.list_rank(spark.createDataFrame(rows, "id long, next long, one long, own long"), ["one", "own"])
    before = np.concatenate(([0], np.cumsum(ids)))
    assert sorted(map(tuple, got.collect())) == sorted((int(v), i, int(before[i])) for i, v in enumerate(ids))


def test_conversation_tree(spark, monkeypatch):
    """Made-up chats: shared starts, a silent one, NULLs, a repeated row, and one with more turns than a block."""
    monkeypatch.setattr(conversation_tree, "TURNS_PER_BLOCK", 4)
    rows = [(1, 0, "user", "hi"), (1, 1, "bot", "hello"), (2, 5, "user", "hi"), (2, 9, "bot", "bye"), (3, None, "user", "hi"),
            (4, 1, None, None), (4, 1, None, None), (None, 0, "user", "hi")]
    rows += [(c, t, "user", f"{t}" if t < 10 else f"{t * c}") for c in (7, 8) for t in range(12)]
    chats = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    nodes, ends = conversation_tree.conversation_tree(chats, spark.createDataFrame([(9,), (1,), (None,)], "conv_id long"))
    assert {(r.conv_id, r.depth): tuple(r)[2:] for r in nodes.collect()} == {
        (1, 0): (None, 7, 3, 5, 2 * 2 + 10), (1, 1): (1, 3, 2, 2, 4), (1, 2): (1, 1, 0, 1, 0), (2, 2): (1, 1, 0, 1, 0),
        (4, 1): (1, 1, 1, 1, 0), (4, 2): (4, 1, 0, 1, 0),
        **{(7, d): (1 if d == 1 else 7, 2, 1 if d < 10 else 2, 2, 11 - d) for d in range(1, 11)},
        **{(c, d): (7 if d == 11 else c, 1, int(d == 11), 1, 0) for c in (7, 8) for d in (11, 12)}}
    assert sorted(map(tuple, ends.collect())) == [(1, 1, 2), (2, 2, 2), (3, 1, 1), (4, 4, 2), (7, 7, 12), (8, 8, 12), (9, 1, 0)]
    nodes, ends = conversation_tree.conversation_tree(chats.limit(0))
    assert nodes.count() == ends.count() == 0
