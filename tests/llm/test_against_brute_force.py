"""Each corpus operator against a plain version of it, on the small tables and on rows made up for the tests."""

import base64
import hashlib
import math
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tambo.llm import (fingerprints, line_dedup, mixture, near_duplicates, packing, secret_scan, token_counts, topk,
                       toxicity, web_archive)
from tambo.llm.words import read_tokenizer

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
LONG = "lorem ipsum dolor sit amet consectetur " * 3000

# Made-up rows: NULLs, empty and blank texts, repeats, ties, one very long text, other scripts.
ODD = [(1, None, "b"), (2, "", None), (3, "  \n\t ", "b"), (4, "one two three", None), (5, "one two three", "a"),
       (6, "ONE two three", "a"), (7, LONG, "a"), (8, LONG + "end", "a"), (9, "日本語 テスト ΑΣ <|endoftext|> x", "é"),
       (10, "a b c d e f g h i j k l m n o p q r s t u", "b"), (11, "a b c d e f g h i j k l m n o p q r s t v", "b"),
       (11, "a b c d e f g h i j k l m n o p q r s t v", "b"), (12, "x\x1cy z", "")]


@pytest.fixture(params=["odd", "small", "empty"])
def docs(request, spark, tiny):
    if request.param == "small":
        return spark.read.parquet(f"{tiny}/documents.parquet")
    rows = ODD if request.param == "odd" else []
    made = spark.createDataFrame(rows, "doc_id long, text string, source string")
    return made.select("*", *[F.lit("clash").alias(c) for c in ("length", "piece", "size", "score", "part", "token")])


def texts(docs):
    return [(r.doc_id, r.text or "") for r in docs.select("doc_id", "text").collect()]


def test_token_counts_equal_the_library(docs):
    from tokenizers import Tokenizer
    vocabulary = read_tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_str(vocabulary)
    want = sorted((i, len(t.encode()), len(library.encode(t, add_special_tokens=False).ids)) for i, t in texts(docs))
    got = token_counts.count_tokens(docs, vocabulary).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_tokens) for r in got) == want
    assert all(r.over_limit == (r.n_tokens > 512) for r in got)


def test_packing_keeps_all_tokens_without_gaps(docs):
    from tokenizers import Tokenizer
    import zlib
    vocabulary = read_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    want = []
    for i, t in texts(docs):
        ids = library.encode(t, add_special_tokens=False).ids + [0]
        want += [(i, n // 2048, n, len(ids[n:n + 2048]), zlib.crc32(np.array(ids[n:n + 2048], "<u4").tobytes()))
                 for n in range(0, len(ids), 2048)]
    got = packing.pack_documents(docs, vocabulary).collect()
    assert sorted(tuple(r)[:5] for r in got) == sorted(want)
    held = defaultdict(list)
    for r in got:
        held[r.sequence_id].append((r.offset, r.length))
    for places in held.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 2048
    assert len(held) <= 1.01 * math.ceil(sum(w[3] for w in want) / 2048) + 1


def test_encoding_forgets_words_that_no_longer_come(monkeypatch):
    from tokenizers import Tokenizer
    vocabulary = read_tokenizer("word_bpe_49k.json")
    library = Tokenizer.from_str(vocabulary)
    monkeypatch.setattr(packing, "RECENT", 100)
    monkeypatch.setattr(packing, "TEXTS_AT_A_TIME", 5)
    packing.remembered.cache_clear()
    # Made-up words: two that every text has, and ten of its own, some of which come again much later.
    made = [" ".join(["always", "Here", *(f"w{chr(97 + i % 23)}{chr(97 + j)}{chr(97 + i // 23 % 5)}" for j in range(10))])
            for i in range(300)]
    got = [np.frombuffer(ids, "<u4").tolist() for ids in packing.encode_words(made, vocabulary)]
    assert got == [library.encode(t, add_special_tokens=False).ids for t in made]
    assert len(set(" ".join(made).split())) > 1000
    assert sum(map(len, packing.remembered(vocabulary))) <= 2 * (100 + 5 * 12)
    packing.remembered.cache_clear()


def test_packing_plan_solves_the_program_then_rounds():
    # Two lengths fill a sequence only in a mix that best fit misses.
    counts = np.zeros(101, dtype=np.int64)
    for length, n in {44: 300, 24: 300, 32: 300, 51: 600, 27: 600, 22: 600, 10: 600}.items():
        counts[length] = n
    least = int(counts @ np.arange(101)) // 100
    uses = packing.fractional_plan(counts, 100, 200)
    used = sum(use * np.bincount(held, minlength=101) for held, use in uses.items())
    assert (used <= counts + 1e-6).all()
    assert any(use % 1 > 1e-6 for use in uses.values())
    plan = packing.plan_sequences(counts, 100)
    assert (sum(n * np.bincount(held, minlength=101) for held, n in plan) == counts).all()
    assert sum(n for _, n in plan) == least < sum(n for _, n in packing.best_fit(counts, 100))


def test_mixture_meets_its_targets(docs):
    rows = [(r.doc_id, len(WORDS.findall(r.text or "")), r.source) for r in docs.collect()]
    sizes = Counter()
    for _, n, source in rows:
        sizes[source] += n
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, open_, rest = {}, set(order), float(sum(sizes.values()))
    while open_:
        share = rest / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 3 * sizes[s]}
        for s in full or open_:
            target[s] = 3.0 * sizes[s] if full else share * weight[s]
            rest -= target[s]
        open_ -= full or set(open_)
    got = mixture.mix_sources(docs).collect()
    assert sorted((r.doc_id, r.size) for r in got) == sorted((i, n) for i, n, _ in rows)
    source_of, taken = {i: s for i, _, s in rows}, Counter()
    for r in got:
        s = source_of[r.doc_id]
        assert r.source_size == sizes[s] and r.target == pytest.approx(target[s], rel=1e-9, abs=1e-6)
        assert r.taken <= 3 * r.size and r.taken == len(r.positions) * r.size
        assert all(0 <= p <= 1 for p in r.positions) and r.positions == sorted(r.positions)
        taken[s] += r.taken
    for s in sizes:
        assert abs(taken[s] - target[s]) <= max(n for _, n, o in rows if o == s)


def shingles(text, n=5):
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in WORDS.findall(text)]
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def test_near_duplicates_lose_no_link(docs):
    sets = {i: shingles(t) for i, t in texts(docs)}
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and both and 100 * both >= 75 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = {k: low if v == high else v for k, v in root.items()}
    got = near_duplicates.near_duplicates(docs).collect()
    assert len(got) == docs.count()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, len(s), root[i]) for i, s in sets.items()}


def test_near_duplicates_of_a_chain_of_edits(spark):
    """Neighbours in a made-up chain are alike, its ends are not; a stranger shares one passage with all."""
    base = [f"w{i}" for i in range(200)]
    rows = [(k, " ".join([f"n{j}" for j in range(6 * k)] + base[6 * k:])) for k in range(25)]
    rows += [(100, " ".join(base[150:] + [f"s{i}" for i in range(100)]))]
    got = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in got} == {k: 0 if k < 100 else 100 for k, _ in rows}


def without_repeats(docs):
    """Every text without the lines that an earlier line matches, by comparing all pairs of lines."""
    lines = sorted((i, n, frozenset(w.lower() for w in WORDS.findall(line))) for i, t in texts(docs) for n, line in
                   enumerate(t.split("\n")) if WORDS.findall(line))
    go = {(j, m) for j, m, b in lines for i, n, a in lines
          if (i, n) < (j, m) and 100 * len(a & b) >= 80 * len(a | b)}
    return {(i, "\n".join(line for n, line in enumerate(t.split("\n")) if (i, n) not in go)) for i, t in texts(docs)}


def test_line_dedup_removes_later_matches(docs):
    got = line_dedup.remove_repeated_lines(docs)
    assert set(docs.columns) | {"lines_removed"} == set(got.columns)
    assert {(r.doc_id, r.text or "") for r in got.collect()} == without_repeats(docs) and got.count() == docs.count()


def test_line_dedup_removes_short_lines(spark):
    """Made-up headings, a script without spaces, and sets of few words that are just alike or just not."""
    rows = [(1, "Contents\n\nこんにちは世界。\n}"), (2, "contents\n\nこんにちは世界。\none two three four"),
            (3, "one two three four five\none two three\n}\n")]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.text, r.lines_removed) for r in got} == {
        1: (rows[0][1], 0), 2: ("\none two three four", 2), 3: ("one two three\n", 2)}


@pytest.mark.parametrize("together", [line_dedup.TOGETHER, 30])
def test_line_dedup_under_crowded_words(spark, monkeypatch, together):
    """Lines that share words with more lines than they meet at first, and match only a distant one."""
    monkeypatch.setattr(line_dedup, "TOGETHER", together)
    rng = np.random.default_rng(3)
    pool = [f"w{i}" for i in range(24)]
    made = [" ".join(rng.choice(pool, 12, replace=False)) for _ in range(400)]
    docs = spark.createDataFrame([(i // 4, "\n".join(made[i:i + 4])) for i in range(0, 400, 4)], "doc_id long, text string")
    want = without_repeats(docs)
    got = {(r.doc_id, r.text) for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got == want and want != set(texts(docs))


def test_secrets(spark, docs, tmp_path):
    made = [(50, "password = 'hunter2hunter2' x token: api_key = longvalue123"),  # made-up credentials
            (51, "é𝄞 AKIAABCDEFGHIJKL012 " + "0a" * 20 + " secret=short"), (52, "password=aaaaaaaa" * 3), (53, None)]
    made.append(made[0])  # a row that occurs twice
    table = docs.select("doc_id", "text").unionByName(spark.createDataFrame(made, "doc_id long, text string"))
    patterns = [("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
                ("access", r"AKIA[A-Z0-9]+", 0, 16), ("hex", r"[0-9a-f]+", 0, 32)]
    want = sorted((i, sorted((m.start(), n, kind, m.end()) for n, (kind, p, g, least) in enumerate(patterns, 1)
                             for m in re.finditer(p, t) if len(m[g]) >= least)) for i, t in texts(table))
    for _ in range(2):  # the second run finds everything in the ledger
        got = secret_scan.find_secrets(table, str(tmp_path)).collect()
        assert sorted((r.doc_id, [tuple(s) for s in r.secrets]) for r in got) == want
    assert spark.read.parquet(f"{tmp_path}/scanned").count() == 3 * len({t for _, t in texts(table)})


def test_likeliest_match_in_bounded_memory():
    # A made-up group of 8,000 near copies: 32 million pairs pass the tests.
    n = 8000
    one, rows = np.zeros(n, dtype=np.int64), np.arange(n)
    sketch = np.zeros((4, n), dtype=np.uint64)
    sketch[0] = np.uint64(1) << (rows % 60).astype(np.uint64)
    tracemalloc.start()
    line, other, differ, found = line_dedup.likeliest(one, rows, one, one + 40, one, sketch, 80)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 400e6
    assert line.tolist() == rows[1:].tolist() and found.tolist() == rows[1:].tolist()
    assert other.tolist() == [0] * 59 + [i % 60 for i in range(60, n)]
    assert differ.tolist() == [2] * 59 + [0] * (n - 60)


def test_archive_round_trip(spark, tiny, tmp_path):
    odd = [(1001, None, None), (1002, "http://x/é\r\na", ""), (1003, "u", "same"), (1004, "u", "same"), (1000, "u", "same")]
    pages = spark.read.parquet(f"{tiny}/pages.parquet").unionByName(
        spark.createDataFrame(odd, "page_id long, url string, html string"))
    rows = {r.page_id: (r.html or "").encode() for r in pages.collect()}
    first = {}
    for i in sorted(rows):
        first.setdefault(rows[i], i)
    folder = f"file://{tmp_path}/warc"
    got = web_archive.read_archive(web_archive.write_archive(pages, folder), folder).collect()
    assert len(got) == len(rows)
    for r in got:
        data = rows[r.page_id]
        revisit = first[data] != r.page_id
        assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (r.record_type, r.refers_to) == (("revisit", first[data]) if revisit else ("response", None))
        assert bytes(r.payload) == (b"" if revisit else data)
    assert web_archive.write_archive(pages.limit(0), folder).count() == 0


def test_archive_goes_on_in_a_new_file_when_one_is_full(spark, tmp_path):
    # 60 made-up pages of 100 kB from one task, in files of 1 MB and more.
    pages = spark.range(60).coalesce(1).selectExpr("id AS page_id", "'u' AS url", "repeat(sha2(cast(id AS string), 256), 1600) AS html")
    files = web_archive.write_archive(pages, f"file://{tmp_path}/warc", file_bytes=1 << 20)
    assert files.count() > 1
    assert files.agg(F.sum("records")).first()[0] == 60
    got = web_archive.read_archive(files, f"file://{tmp_path}/warc").select("page_id", "payload_bytes").collect()
    assert sorted(got) == [(i, 102_400) for i in range(60)]


def test_top_products_are_exact(spark, tiny):
    table = spark.read.parquet(f"{tiny}/embeddings.parquet").select("vec_id", "embedding")
    odd = [(9000, None), (9001, [1.0, None]), (9002, [float("nan")]), (9003, [float("inf")]), (9050, [0.5] * 64)]
    odd += [(9100 + i, [0.25] * 64) for i in range(20)]  # ties
    table = table.unionByName(spark.createDataFrame(odd, "vec_id long, embedding array<float>"))
    vectors = {r.vec_id: [math.floor(256 * x) for x in r.embedding] for r in table.collect()
               if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)}
    want = []
    for q in (v for v in vectors if v % 50 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[q], v)), i) for i, v in vectors.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(scores, 1)]
    ready = topk.whole_vectors(table)
    got = topk.top_products(ready.where("vec_id % 50 = 0"), ready, 5).collect()
    assert sorted(map(tuple, got)) == sorted(want)
    assert topk.top_products(ready.limit(0), ready, 5).count() == 0


def test_toxicity_on_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    scored = toxicity.score_documents(docs, *toxicity.train(docs, labels)).join(labels, "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("double"))).first()[0]
    assert right > 0.95
    nothing = toxicity.score_documents(spark.createDataFrame(ODD, "doc_id long, text string, source string"),
                                       *toxicity.train(docs, labels.limit(0)))
    assert nothing.where("predicted = 1").count() == 0 and nothing.count() == len(ODD)


def test_fingerprints(docs):
    rows = sorted({(i, t) for i, t in texts(docs)}, reverse=True)
    got = {r.doc_id: r for r in fingerprints.near_copies(fingerprints.fingerprint_edits(docs)).collect()}
    assert set(got) == {i for i, _ in rows}
    for (i, t), (_, after) in zip(rows, rows[1:] + rows[:1]):
        edited = t[:len(t) - len(t) // 3] + after[:len(t) // 3]
        if i != 11:  # repeated rows follow each other
            assert bytes(got[i].edited_sha256) == hashlib.sha256(edited.encode()).digest()
            if len(t) > 1000:
                assert got[i].near_edited > 0.4 and (got[i].near_next < 0.3 or after[:500] == t[:500])
    prints = defaultdict(set)
    for i, t in rows:
        prints[t].add(bytes(got[i].fingerprint))
    assert all(len(p) == 1 for p in prints.values())


def test_next_texts_over_thousands_of_partitions(spark):
    """Each range of documents lends its first text to the one before it, however many ranges there are."""
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.col("id").cast("string").alias("text"))
    spark.conf.set("spark.sql.shuffle.partitions", "2500")
    try:
        plan = fingerprints.with_next_text(docs)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert plan.coalesce(8).agg(F.count("*"), F.count_if("extra")).first()[0] > 3000 + 2000


@pytest.mark.parametrize("together", [fingerprints.TOGETHER, 20])
def test_near_copies_reach_their_whole_group(spark, monkeypatch, together):
    """Made-up copies that are near an original with a larger doc_id, but seldom near each other."""
    monkeypatch.setattr(fingerprints, "TOGETHER", together)
    rng = np.random.default_rng(5)
    rows = []
    for group, filled in enumerate((64, 64, 5, 40)):
        original = np.where(np.arange(64) < filled, rng.integers(1, 256, 64), 0).astype(np.uint8)
        for i in range(100):
            changed = (rng.random(64) < 0.14) & (original > 0) & (i < 99)
            rows.append((4 * i + group, np.where(changed, rng.integers(1, 256, 64), original).astype(np.uint8).tobytes()))
    rows += [(1000, rows[7][1]), (3, rows[150][1]), (1001, bytes(64)), (1002, bytes(64))]
    root = list(range(len(rows)))
    for i, (_, a) in enumerate(rows):
        for j, (_, b) in enumerate(rows[:i]):
            if root[i] != root[j] and any(a) and any(b) and fingerprints.likeness(a, b) >= 0.8:
                root = [root[j] if r == root[i] else r for r in root]
    least = {r: min(d for (d, _), own in zip(rows, root) if own == r) for r in root}
    got = fingerprints.near_copies(spark.createDataFrame(rows, "doc_id long, fingerprint binary")).collect()
    assert sorted((r.doc_id, bytes(r.fingerprint), r.near_id) for r in got) == sorted(
        (d, p, least[r]) for (d, p), r in zip(rows, root))
