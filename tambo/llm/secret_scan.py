"""Find secrets in every version of every document, scanning each content only once per rule version.

Contents are addressed by their SHA-256. A ledger keeps which content was scanned by which version of which rule, and
what was found. A run scans only pairs that the ledger lacks, adds them, and joins the findings back to every document
that has the content, copies and later versions included.
"""

from __future__ import annotations

import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambo.llm.common import rejoin, staged
from tambo.sources.io import work_root


class Rule(NamedTuple):
    """A kind of secret: matches of `pattern` whose `group` has at least `least` characters. Change `version` with it."""
    kind: str
    pattern: str
    group: int
    least: int
    version: int = 1


RULES = (
    Rule("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)


def scan(contents: DataFrame, rule: Rule) -> DataFrame:
    """Matches of one rule in `contents` (content_id, text): content_id, kind, version, start, stop (code points).

    Matches are the leftmost ones that don't overlap; then too short ones are dropped. A match starts where the text
    between matches and the matches so far end.
    """
    pattern = F.lit(rule.pattern)
    found = contents.where(F.col("text").rlike(rule.pattern)).select("content_id", F.posexplode(F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda x: F.length(x)).alias("whole"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda x: F.length(x)).alias("part"),
    )).alias("place", "m"))
    upto = Window.partitionBy("content_id").orderBy("place")
    stop = F.sum(F.col("m.gap") + F.coalesce("m.whole", F.lit(0))).over(upto)
    return (found.select("content_id", F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"),
                         (stop - F.col("m.whole")).alias("start"), stop.alias("stop"), F.col("m.part").alias("part"))
            .where(F.col("part") >= rule.least).drop("part"))


def update_ledger(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger folder lacks and return all findings: content_id, kind, version, start, stop.

    `documents` has doc_id, text and content_id. The folder holds the tables `scanned` and `findings`, which grow by
    a part per run. Findings are written first: a run that stops between the two scans the same contents again, and
    the repeats are dropped on reading.
    """
    spark = documents.sparkSession
    scanned_at, findings_at = f"{ledger}/scanned", f"{ledger}/findings"
    pairs, spans = "content_id string, kind string, version int", "start long, stop long"
    for path, columns in ((scanned_at, pairs), (findings_at, f"{pairs}, {spans}")):
        spark.createDataFrame([], columns).write.mode("append").parquet(path)
    scanned = spark.read.schema(pairs).parquet(scanned_at)
    wanted = F.array(*[F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules])
    open_pairs = staged(documents.groupBy("content_id").agg(F.min("doc_id").alias("doc_id")).withColumn(
        "rule", F.explode(wanted)).select("content_id", "doc_id", "rule.*").join(
        scanned, ["content_id", "kind", "version"], "left_anti"))
    unseen = open_pairs.groupBy("content_id", "doc_id").agg(F.collect_set("kind").alias("kinds"))
    texts = documents.join(unseen.withColumnsRenamed({"content_id": "_content", "doc_id": "_doc"}),
                           (F.col("doc_id") == F.col("_doc")) & (F.col("content_id") == F.col("_content")))
    # Few contents hold a secret; only those are kept for the exact search of each rule.
    any_rule = [F.array_contains("kinds", r.kind) & F.col("text").rlike(r.pattern) for r in rules]
    holding = staged(texts.select("content_id", "text", F.array_compact(F.array(*[
        F.when(hit, F.lit(r.kind)) for hit, r in zip(any_rule, rules)])).alias("kinds")).where(F.size("kinds") > 0)
        .dropDuplicates(["content_id"]))  # a row may occur twice
    new = None
    for rule in rules:
        part = scan(holding.where(F.array_contains("kinds", rule.kind)), rule)
        new = part if new is None else new.unionByName(part)
    new.select("content_id", "kind", "version", "start", "stop").write.mode("append").parquet(findings_at)
    open_pairs.select("content_id", "kind", "version").write.mode("append").parquet(scanned_at)
    current = F.array_contains(wanted, F.struct("kind", "version"))
    return spark.read.schema(f"{pairs}, {spans}").parquet(findings_at).where(current).distinct()


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Secrets of each row of `docs` (doc_id, text): doc_id and `secrets`, an array of (start, order, kind, stop).

    Positions count code points. The array is sorted by start, then by the rules' order. NULL text is empty. Repeated
    rows each give a row; rows with a NULL id keep it. Other columns are ignored.
    """
    versions = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "content_id", F.sha2("text", 256))
    keyed = versions.withColumn("doc_id", F.coalesce("doc_id", F.lit(-1 << 62)))
    order = F.array_position(F.array(*[F.lit(r.kind) for r in rules]), F.col("kind"))
    found = update_ledger(keyed, ledger, rules).groupBy("content_id").agg(F.sort_array(F.collect_list(
        F.struct("start", order.alias("order"), "kind", "stop"))).alias("secrets"))
    return rejoin(versions.select("doc_id", "content_id"), found, ["content_id"]).select(
        "doc_id", F.coalesce("secrets", F.array().cast(found.schema["secrets"].dataType)).alias("secrets"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans, from a ledger begun for this run."""
    found = find_secrets(spark.read.parquet(f"{tables}/documents.parquet"),
                         f"{work_root(spark)}/secret-ledger-{uuid.uuid4().hex}")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, r.kind))).cast("long").alias(f"n_{r.kind}") for r in RULES]
    spans = F.concat_ws(",", F.transform("secrets", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"),
                                                                          s["stop"].cast("string"))))
    return found.select("doc_id", *counts, F.sha2(spans, 256).alias("base_sha256"), spans.alias("spans"))
