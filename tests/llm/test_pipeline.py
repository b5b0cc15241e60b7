"""Every stage of the corpus pipeline on small rows: what must go goes, clean documents stay."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string"


def plain_text(seed, n=60):
    """Made-up words, different for each seed."""
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnoprstuvz", k=rng.randint(4, 9))) for _ in range(n))


def table(spark, rows):
    """Documents from (doc_id, text, source), with a further column whose name operators use too."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), "clash") for i, t, s in rows], SCHEMA)


def rows_of(df):
    assert df.columns == list(pipeline.COLUMNS)
    return [(r.doc_id, r.text, r.source) for r in df.collect()]


def test_toxic_documents_go(spark, data_root):
    tables = f"{data_root}/sf0.1"
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    kept = {r.doc_id for r in pipeline.drop_toxic(spark, docs, tables).select("doc_id").collect()}
    toxic, clean = [i for i, t in labels.items() if t == 1], [i for i, t in labels.items() if t == 0]
    assert sum(i in kept for i in toxic) < 0.1 * len(toxic)
    assert sum(i in kept for i in clean) > 0.98 * len(clean)


def test_documents_of_repeated_lines_only_go(spark, tiny):
    line, other = plain_text(1, 12), plain_text(2, 12)
    docs = table(spark, [(1, line, "a"), (2, line, "a"), (3, f"{other}\n{line}", "a"), (4, None, None), (5, "", "b")])
    got = pipeline.drop_repeated_lines(spark, docs, tiny)
    assert {(i, (t or "").strip()) for i, t, _ in rows_of(got)} == {(1, line), (3, other), (4, ""), (5, "")}
    assert {r.doc_id: r.n_chars for r in got.collect()}[3] == len({r.doc_id: r.text for r in got.collect()}[3])


def test_one_document_of_a_group_stays(spark, tiny):
    text = plain_text(3)
    docs = table(spark, [(4, text, "a"), (2, text + " end", "b"), (9, "begin " + text, None), (5, plain_text(4), "a"),
                         (6, None, "a"), (7, "", "a")])
    assert sorted(i for i, _, _ in rows_of(pipeline.keep_one_per_group(spark, docs, tiny))) == [2, 5, 6, 7]


def test_mixing_keeps_rows_that_share_an_id_apart(spark, tiny):
    # One source is drawn once from end to end, whatever its rows' ids are.
    rows = [(1, plain_text(5), "a"), (1, plain_text(6), "a"), (None, plain_text(7), "a"), (None, plain_text(8), "a"),
            (2, plain_text(9), "a"), (2, plain_text(9), "a")]
    assert Counter(rows_of(pipeline.mix(spark, table(spark, rows), tiny))) == Counter(rows)


@pytest.mark.parametrize("stage", [pipeline.drop_repeated_lines, pipeline.keep_one_per_group, pipeline.mix])
def test_no_documents(spark, tiny, stage):
    assert rows_of(stage(spark, table(spark, []), tiny)) == []


def test_all_stages_end_in_packed_sequences(spark, tiny):
    pieces = pipeline.run(spark, tiny).collect()
    filled = Counter()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled[p.sequence_id]
        filled[p.sequence_id] += p.length
    assert filled and max(filled.values()) <= 2048
