"""Eight-dimension audit of the municipality registry.

The registry is one row per municipality (a few thousand rows) but wide; every
per-column profile is one aggregate over all columns, never a loop of jobs.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambo.functions import sql_text as S
from tambo.functions.columns import full_match, normalize_code, pct, to_number, trim_ws
from tambo.operators import profile
from tambo.operators.rules import (
    Rule, check_any_negative, check_range, check_sum_parts, duplicate_groups, evaluate_rules, violation,
)
from tambo.sources.tables import REGISTRY, read_table

KEY_COLUMNS = ["idmunici", "ubigeo", "ccdd", "ccpp", "ccdi"]
NAME_COLUMNS = ["departamento", "provincia", "distrito"]
IDENTITY_COLUMNS = ["idmunici", "ubigeo", "ccdd", "ccpp", "ccdi", "departamento", "provincia", "distrito"]
# Upper-case place names: letters with Spanish accents, digits, and a few punctuation marks.
NAME_PATTERN = r"[A-ZÁÉÍÓÚÜÑ0-9 .º°()/-]+"
SURVEY_YEAR = 2022


def registry(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, REGISTRY)


def ubigeo6(c: str = "ubigeo"):
    return normalize_code(c, 6)


def parts6():
    return F.concat(normalize_code("ccdd", 2), normalize_code("ccpp", 2), normalize_code("ccdi", 2))


def count_triples(df: DataFrame) -> list[str]:
    cols = set(df.columns)
    prefixes = []
    for c in df.columns:
        m = re.fullmatch(r"(.+)_t", c)
        if m and f"{m.group(1)}_m" in cols and f"{m.group(1)}_h" in cols:
            prefixes.append(m.group(1))
    return prefixes


# ---- rule catalogs ------------------------------------------------------------------------


def key_consistency_rules() -> list[Rule]:
    ccdi_num = to_number("ccdi")
    expected_tipo = F.when(ccdi_num == 1, 1).otherwise(2)
    return [
        Rule("ubigeo_parts", "consistencia", violation(ubigeo6() != parts6(), True), "ALTA"),
        Rule("tipomuni_expected", "consistencia", violation(F.col("tipomuni") != expected_tipo, True), "MEDIA"),
        Rule("idmunici_twin", "consistencia", violation(ubigeo6("idmunici") != ubigeo6("ubigeo"), True), "MEDIA"),
    ]


def validity_rules() -> list[Rule]:
    rules = [Rule(f"name_{c}", "validez", violation(~full_match(trim_ws(c), NAME_PATTERN), True), "MEDIA")
             for c in NAME_COLUMNS]
    rules += [
        Rule("tipomuni_domain", "validez", violation(~F.col("tipomuni").isin(1, 2), True), "MEDIA"),
        Rule("ubigeo_format", "validez", violation(~full_match("ubigeo", r"\d{6}"), True), "ALTA"),
        Rule("code_width", "validez", violation(~(full_match("ccdd", r"\d{2}") & full_match("ccpp", r"\d{2}")
                                                  & full_match("ccdi", r"\d{2}")), True), "MEDIA"),
    ]
    return rules


def accuracy_rules() -> list[Rule]:
    return [
        Rule("ubigeo_shape", "exactitud", violation(~full_match(ubigeo6(), r"\d{6}"), True), "ALTA"),
        Rule("ccdd_range", "exactitud", check_range(to_number("ccdd"), 1, 25, on_null=True), "ALTA"),
        Rule("ccpp_range", "exactitud", check_range(to_number("ccpp"), 1, 99, on_null=True), "MEDIA"),
        Rule("ccdi_range", "exactitud", check_range(to_number("ccdi"), 1, 99, on_null=True), "MEDIA"),
        Rule("tipomuni_value", "exactitud", violation(~F.col("tipomuni").isin(1, 2), True), "MEDIA"),
        Rule("year_value", "exactitud", violation(F.col("anio") != SURVEY_YEAR, True), "MEDIA"),
    ]


def row_rules(df: DataFrame) -> list[Rule]:
    """Every registry rule as a row predicate (grouped ones through window counts)."""
    numeric = profile.numeric_columns(df, exclude=["tipomuni", "anio"])
    dup_id = F.when(F.col("idmunici").isNotNull(), F.count(F.lit(1)).over(Window.partitionBy("idmunici")))
    dup_ub = F.when(ubigeo6().isNotNull(), F.count(F.lit(1)).over(Window.partitionBy(ubigeo6())))
    dup_identity = F.count(F.lit(1)).over(Window.partitionBy(*IDENTITY_COLUMNS[:7]))
    worst = _worst_columns(df)
    rules = [Rule(f"missing_{c}", "completitud", F.col(f"`{c}`").isNull(), "ALTA", unit="cells") for c in worst]
    rules += accuracy_rules() + key_consistency_rules()[:2]
    rules += [
        Rule("idmunici_shape", "integridad", violation(~full_match("idmunici", r"\d{6}"), True), "ALTA"),
        Rule("idmunici_repeated", "integridad", F.coalesce(dup_id > 1, F.lit(False)), "ALTA"),
        Rule("ubigeo_repeated", "integridad", F.coalesce(dup_ub > 1, F.lit(False)), "ALTA"),
        Rule("code_out_of_range", "razonabilidad",
             check_range(to_number("ccdd"), 1, 25) | check_range(to_number("ccpp"), 1, 99)
             | check_range(to_number("ccdi"), 1, 99), "MEDIA"),
        Rule("negative_indicator", "razonabilidad", check_any_negative(numeric), "MEDIA"),
        Rule("year_not_current", "oportunidad", violation(F.col("anio") != SURVEY_YEAR, True), "MEDIA"),
        Rule("identity_repeated", "unicidad", dup_identity > 1, "MEDIA"),
        Rule("ubigeo_key_repeated", "unicidad", F.coalesce(dup_ub > 1, F.lit(False)), "MEDIA"),
    ]
    rules += validity_rules()[:4]
    return rules


def _worst_columns(df: DataFrame, top: int = 20) -> list[str]:
    """Names of the `top` columns with the most NULLs (ties by name): a bounded list."""
    prof = null_profile(df)
    return [r[0] for r in prof.where(F.col("top20")).select("column_name").collect()][:top]


# ---- findings ------------------------------------------------------------------------------


def null_profile(df: DataFrame) -> DataFrame:
    prof = profile.null_profile(df)
    # Window over the column list only (one row per column), not over data rows.
    w = Window.orderBy(F.desc("missing"), F.asc("column_name"))
    key = F.col("column_name").isin(KEY_COLUMNS)
    sev = (F.when((F.col("percentage") > 10) | (key & (F.col("missing") > 0)), "ALTA")
           .when(F.col("percentage") > 5, "MEDIA").otherwise("BAJA"))
    return prof.withColumn("rank", F.row_number().over(w).cast("int")).select(
        "column_name", "missing", "total", "percentage", "rank", (F.col("rank") <= 20).alias("top20"),
        sev.alias("severity"))


def negative_profile(df: DataFrame) -> DataFrame:
    return profile.negative_profile(df, exclude=["tipomuni", "anio"])


def sum_parts(df: DataFrame) -> DataFrame:
    prefixes = count_triples(df)
    preds = {p: check_sum_parts(f"{p}_t", [f"{p}_m", f"{p}_h"]) for p in prefixes}
    anyp = F.lit(False)
    for c in preds.values():
        anyp = anyp | c
    rules = [Rule(p, "razonabilidad", c) for p, c in preds.items()] + [Rule("ANY", "razonabilidad", anyp)]
    return evaluate_rules(df, rules).select(F.col("rule").alias("prefix"), "affected", "total", "percentage")


def key_consistency(df: DataFrame) -> DataFrame:
    return evaluate_rules(df, key_consistency_rules()).select("rule", "affected", "total", "percentage")


def uniqueness(df: DataFrame) -> DataFrame:
    whole = duplicate_groups(df, df.columns, "whole_row")
    keyed = duplicate_groups(df.select(ubigeo6().alias("_ub")), ["_ub"], "ubigeo", dropna=True)
    total = df.agg(F.count(F.lit(1)).cast("long").alias("_t"))
    keyed = keyed.crossJoin(total).select("rule", "member_rows", "surplus_rows", F.col("_t").alias("total"),
                                          pct("member_rows", "_t").alias("percentage"))
    return whole.unionByName(keyed)


def validity(df: DataFrame) -> DataFrame:
    return evaluate_rules(df, validity_rules()).select("rule", "affected", "total", "percentage")


def rule_findings(df: DataFrame) -> DataFrame:
    """Accuracy, integrity, reasonableness and timeliness: rows that break each rule, by dimension and rule.

    Row rules take one aggregate. Repeated codes are counted group by group, so no task holds all rows of a code.
    """
    def code(c: str) -> F.Column:
        return ubigeo6(c)

    year = violation(F.col("anio") != SURVEY_YEAR, True)
    ranges = [check_range(to_number(c), 1, most, on_null=True) for c, most in (("ccdd", 25), ("ccpp", 99), ("ccdi", 99))]
    outside = check_range(to_number("ccdd"), 1, 25) | check_range(to_number("ccpp"), 1, 99) | check_range(to_number("ccdi"), 1, 99)
    rules = [
        Rule("ubigeo_length", "exactitud", violation(F.length(code("ubigeo")) != 6, True), "ALTA"),
        Rule("ubigeo_digits", "exactitud", violation(~full_match(code("ubigeo"), r"\d{6}"), True), "ALTA"),
        *[Rule(f"{c}_range", "exactitud", r, "ALTA") for c, r in zip(("ccdd", "ccpp", "ccdi"), ranges)],
        Rule("tipomuni_domain", "exactitud", violation(~F.col("tipomuni").isin(1, 2), True), "ALTA"),
        Rule("year_not_2022", "exactitud", year, "MEDIA"),
        Rule("idmunici_format", "integridad", violation(~full_match(code("idmunici"), r"\d{6}"), True), "ALTA"),
        Rule("place_code_range", "razonabilidad", outside, "ALTA"),
        Rule("indicator_negative", "razonabilidad",
             check_any_negative(profile.numeric_columns(df, exclude=["tipomuni", "anio"])), "MEDIA"),
        Rule("year_not_2022", "oportunidad", year, "MEDIA"),
    ]
    found = evaluate_rules(df, rules).select("dimension", "rule", "affected", "total", "percentage", "severity")
    for c in ("idmunici", "ubigeo"):
        repeated = duplicate_groups(df.select(code(c).alias("code")), ["code"], f"{c}_repeated", dropna=True)
        found = found.unionByName(repeated.select(F.lit("integrity").alias("dimension"), "rule", F.col("member_rows").alias(
            "affected"), "total", "percentage", F.lit("ALTA").alias("severity")))
    return found


def all_findings(df: DataFrame, rules: list[Rule] | None = None) -> DataFrame:
    return evaluate_rules(df, rules or row_rules(df))


# ---- jobs ------------------------------------------------------------------------------------


def registry_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells per registry column, ranked, with the twenty worst marked."""
    return null_profile(registry(spark, base_dir))


def registry_negative_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative cells per numeric indicator column, for columns that have any."""
    return negative_profile(registry(spark, base_dir))


def registry_sum_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows whose count total differs from women plus men, per triple and overall."""
    return sum_parts(registry(spark, base_dir))


def registry_key_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Municipality codes disagreeing with their parts or twin id; types disagreeing with districts."""
    return key_consistency(registry(spark, base_dir))


def registry_uniqueness_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in repeated groups (whole rows, normalized code) and the dedup surplus."""
    return uniqueness(registry(spark, base_dir))


def registry_rule_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Registry rows that break each accuracy, integrity, reasonableness and timeliness rule."""
    return rule_findings(registry(spark, base_dir))


def registry_validity_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed place names, municipality types and code shapes."""
    return validity(registry(spark, base_dir))


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

_RANGES = {"ccdd": 25, "ccpp": 99, "ccdi": 99}
_SIX = "regexp_full_match({}, '\\d{{6}}')"
_BROKEN = {
    "accuracy": {
        "ubigeo_length": f"coalesce(length({S.code('ubigeo', 6)}) <> 6, true)",
        "ubigeo_digits": f"NOT coalesce({_SIX.format(S.code('ubigeo', 6))}, false)",
        **{f"{c}_range": f"coalesce({S.number(c)} NOT BETWEEN 1 AND {n}, true)" for c, n in _RANGES.items()},
        "tipomuni_domain": "coalesce(tipomuni NOT IN (1, 2), true)", "year_not_2022": "anio <> 2022"},
    "integrity": {
        "idmunici_format": f"NOT coalesce({_SIX.format(S.code('idmunici', 6))}, false)",
        **{f"{c}_repeated": f"{S.code(c, 6)} IN (SELECT {S.code(c, 6)} FROM muni_registry WHERE {c} IS NOT NULL GROUP BY 1 "
                            "HAVING count(*) > 1)" for c in ("idmunici", "ubigeo")}},
    "reasonableness": {
        "place_code_range": " OR ".join(f"coalesce({S.number(c)} NOT BETWEEN 1 AND {n}, false)" for c, n in _RANGES.items()),
        "indicator_negative": "least(*COLUMNS(lambda c: c SIMILAR TO 'p\\d.*|.*_(t|m|h|nm|nh|cm|ch)')) < 0"},
    "timeliness": {"year_not_2022": "anio <> 2022"},
}
RULE_FINDINGS_SQL = " UNION ALL ".join(
    f"""SELECT '{dimension}' AS dimension, '{rule}' AS rule, count(*) FILTER (WHERE {broken}) AS affected, count(*) AS total,
        {S.pct(f'count(*) FILTER (WHERE {broken})', 'count(*)')} AS percentage,
        '{"MEDIA" if rule in ("year_not_2022", "indicator_negative") else "ALTA"}' AS severity FROM muni_registry"""
    for dimension, rules in _BROKEN.items() for rule, broken in rules.items())

KEY_CONSISTENCY_SQL = f"""
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE {S.code('ubigeo', 6)} IS DISTINCT FROM
      ({S.code('ccdd', 2)} || {S.code('ccpp', 2)} || {S.code('ccdi', 2)})
      OR ubigeo IS NULL OR ccdd IS NULL OR ccpp IS NULL OR ccdi IS NULL) AS ubigeo_parts,
    count(*) FILTER (WHERE tipomuni IS NULL
      OR tipomuni <> (CASE WHEN {S.number('ccdi')} = 1 THEN 1 ELSE 2 END)) AS tipomuni_expected,
    count(*) FILTER (WHERE idmunici IS NULL OR ubigeo IS NULL
      OR {S.code('idmunici', 6)} <> {S.code('ubigeo', 6)}) AS idmunici_twin
  FROM muni_registry
), u AS (UNPIVOT c ON ubigeo_parts, tipomuni_expected, idmunici_twin INTO NAME rule VALUE affected)
SELECT rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       {S.pct('affected', 'total')} AS percentage FROM u
"""

VALIDITY_FINDINGS_SQL = f"""
WITH c AS (
  SELECT count(*) AS total,
    {", ".join(f"count(*) FILTER (WHERE {c} IS NULL OR NOT regexp_full_match({S.trimmed(c)}, '[A-ZÁÉÍÓÚÜÑ0-9 .º°()/-]+')) AS name_{c}" for c in NAME_COLUMNS)},
    count(*) FILTER (WHERE tipomuni IS NULL OR tipomuni NOT IN (1, 2)) AS tipomuni_domain,
    count(*) FILTER (WHERE ubigeo IS NULL OR NOT regexp_full_match(ubigeo, '\\d{{6}}')) AS ubigeo_format,
    count(*) FILTER (WHERE ccdd IS NULL OR ccpp IS NULL OR ccdi IS NULL OR NOT regexp_full_match(ccdd, '\\d\\d')
      OR NOT regexp_full_match(ccpp, '\\d\\d') OR NOT regexp_full_match(ccdi, '\\d\\d')) AS code_width
  FROM muni_registry
), u AS (UNPIVOT c ON name_departamento, name_provincia, name_distrito, tipomuni_domain, ubigeo_format, code_width
         INTO NAME rule VALUE affected)
SELECT rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       {S.pct('affected', 'total')} AS percentage FROM u
"""

SUM_PARTS_SQL = f"""
WITH c AS (
  SELECT count(*) AS total,
    {", ".join(f"count(*) FILTER (WHERE abs(coalesce({p}_t, 0) - (coalesce({p}_m, 0) + coalesce({p}_h, 0))) > 0.01) AS {p}"
               for p in ["pob", "emp", "reg", "ser", "cap", "vot", "seg", "aso"])},
    count(*) FILTER (WHERE {" OR ".join(f"abs(coalesce({p}_t, 0) - (coalesce({p}_m, 0) + coalesce({p}_h, 0))) > 0.01"
                                        for p in ["pob", "emp", "reg", "ser", "cap", "vot", "seg", "aso"])}) AS "ANY"
  FROM muni_registry
), u AS (UNPIVOT c ON pob, emp, reg, ser, cap, vot, seg, aso, "ANY" INTO NAME prefix VALUE affected)
SELECT prefix, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       {S.pct('affected', 'total')} AS percentage FROM u
"""

UNIQUENESS_FINDINGS_SQL = f"""
WITH w AS (SELECT COLUMNS(*), count(*) AS c FROM muni_registry GROUP BY ALL),
k AS (SELECT {S.code('ubigeo', 6)} AS code, count(*) AS c FROM muni_registry WHERE ubigeo IS NOT NULL GROUP BY 1),
t AS (SELECT count(*) AS total FROM muni_registry)
SELECT rule, CAST(member_rows AS BIGINT) AS member_rows, CAST(surplus_rows AS BIGINT) AS surplus_rows,
       CAST(total AS BIGINT) AS total, {S.pct('member_rows', 'total')} AS percentage FROM (
  SELECT 'whole_row' AS rule, coalesce(sum(c) FILTER (WHERE c > 1), 0) AS member_rows,
         coalesce(sum(c - 1) FILTER (WHERE c > 1), 0) AS surplus_rows FROM w
  UNION ALL
  SELECT 'ubigeo', coalesce(sum(c) FILTER (WHERE c > 1), 0), coalesce(sum(c - 1) FILTER (WHERE c > 1), 0) FROM k
), t
"""

NULL_PROFILE_SQL = f"""
WITH c AS (SELECT count(*) - count(COLUMNS(*)) FROM muni_registry),
u AS (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE missing),
t AS (SELECT count(*) AS total FROM muni_registry),
r AS (SELECT *, row_number() OVER (ORDER BY missing DESC, column_name) AS rank FROM u)
SELECT column_name, CAST(missing AS BIGINT) AS missing, CAST(total AS BIGINT) AS total,
       {S.pct('missing', 'total')} AS percentage, CAST(rank AS INTEGER) AS rank, rank <= 20 AS top20,
       CASE WHEN {S.pct('missing', 'total')} > 10
                 OR (column_name IN ('idmunici', 'ubigeo', 'ccdd', 'ccpp', 'ccdi') AND missing > 0) THEN 'ALTA'
            WHEN {S.pct('missing', 'total')} > 5 THEN 'MEDIA' ELSE 'BAJA' END AS severity
FROM r, t
"""

NEGATIVE_PROFILE_SQL = f"""
WITH c AS (SELECT sum(CASE WHEN COLUMNS(lambda c: c NOT IN ('tipomuni', 'anio', 'idmunici', 'ubigeo', 'ccdd', 'ccpp',
                                                          'ccdi', 'departamento', 'provincia', 'distrito', 'obs_general'))
                            < 0 THEN 1 ELSE 0 END) FROM muni_registry),
u AS (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE negatives),
t AS (SELECT count(*) AS total FROM muni_registry)
SELECT column_name, CAST(negatives AS BIGINT) AS negatives, CAST(total AS BIGINT) AS total,
       {S.pct('negatives', 'total')} AS percentage
FROM u, t WHERE negatives > 0
"""
