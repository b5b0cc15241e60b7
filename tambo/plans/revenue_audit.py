"""Eight-dimension audit of the revenue ledger.

Row rules of a dimension are counted in one aggregate over the municipal rows;
grouped rules (duplicates, code/name conflicts, period coverage) add one
shuffle each, on small partial aggregates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.functions.columns import (
    NUMBER_PATTERN, first_four_digits, full_match, is_blank, pct, to_int, to_number, trim_ws, ubigeo_from_parts,
)
from tambo.functions import sql_text as S
from tambo.operators import profile, reports
from tambo.operators.quantiles import global_quantiles
from tambo.operators.rules import (
    Rule, check_range, code_name_conflicts, duplicate_groups, evaluate_rules, violation,
)
from tambo.plans.ledger_common import (
    AMOUNTS, BUSINESS_KEY, CRITICAL, FIRST_YEAR, LAST_YEAR, LEVEL_NAMES, LINEAGE, ledger, municipal, typed_amounts,
)

# ---- rule catalogs ------------------------------------------------------------------------


def accuracy_rules(amounts: list | None = None) -> list[Rule]:
    """Accuracy rules on typed amount columns (or on the given amount expressions)."""
    pia, pim, rec = amounts or [F.col(a) for a in AMOUNTS]
    return [
        Rule("pia_negative", "exactitud", violation(pia < 0), "ALTA"),
        Rule("pim_negative", "exactitud", violation(pim < 0), "ALTA"),
        Rule("recaudado_negative", "exactitud", violation(rec < 0), "ALTA"),
        Rule("pim_below_pia", "exactitud", violation((pim < pia) & (pia > 0)), "MEDIA"),
        Rule("recaudado_over_2x_pim", "exactitud", violation((rec > 2 * pim) & (pim > 0)), "MEDIA"),
    ]


def integrity_rules() -> list[Rule]:
    ubigeo = ubigeo_from_parts()
    dep = to_number("DEPARTAMENTO_EJECUTORA")
    return [
        Rule("ubigeo_length", "integridad", violation(F.length(ubigeo) != 6, True), "ALTA"),
        Rule("department_range", "integridad", check_range(dep, 1, 25, on_null=True), "ALTA"),
        Rule("year_range", "integridad", check_range("ANO_DOC", FIRST_YEAR, LAST_YEAR, on_null=True), "ALTA"),
        Rule("month_range", "integridad", check_range("MES_DOC", 1, 12, on_null=True), "ALTA"),
        Rule("sec_ejec_missing", "integridad", is_blank("SEC_EJEC"), "ALTA"),
    ]


def consistency_row_rules() -> list[Rule]:
    return [
        Rule("level_name", "consistencia",
             violation(F.col("NIVEL_GOBIERNO_NOMBRE") != LEVEL_NAMES["M"], True), "MEDIA"),
        Rule("file_year", "consistencia",
             violation(F.col("ANO_DOC") != first_four_digits("ARCHIVO_ORIGEN"), True), "MEDIA"),
    ]


def validity_scoped_rules() -> list[Rule]:
    fuente = to_int("FUENTE_FINANCIAMIENTO")
    amount_bad = None
    for a in AMOUNTS:
        bad = ~is_blank(a) & ~F.coalesce(full_match(trim_ws(a), NUMBER_PATTERN), F.lit(False))
        amount_bad = bad if amount_bad is None else amount_bad | bad
    return [
        Rule("rubro_format", "validez", violation(~full_match("RUBRO", r"\d{1,2}"), True), "MEDIA"),
        Rule("fuente_domain", "validez", violation(~fuente.between(1, 5), True), "MEDIA"),
        Rule("amount_text", "validez", amount_bad, "ALTA"),
    ]


def validity_table_rules() -> list[Rule]:
    return [
        Rule("level_domain", "validez", violation(~F.col("NIVEL_GOBIERNO").isin(list(LEVEL_NAMES)), True), "ALTA"),
        Rule("level_name_domain", "validez",
             violation(~F.col("NIVEL_GOBIERNO_NOMBRE").isin(list(LEVEL_NAMES.values())), True), "MEDIA",
             scored=False),
    ]


# ---- findings per dimension ------------------------------------------------------------


def accuracy_findings(raw: DataFrame) -> DataFrame:
    df = typed_amounts(municipal(raw))
    return evaluate_rules(df, accuracy_rules()).select("dimension", "rule", "affected", "total", "percentage",
                                                        "severity")


def integrity_findings(raw: DataFrame) -> DataFrame:
    return evaluate_rules(municipal(raw), integrity_rules()).select("rule", "affected", "total", "percentage")


def consistency_findings(raw: DataFrame) -> DataFrame:
    m = municipal(raw)
    rows = evaluate_rules(m, consistency_row_rules()).select("rule", "affected", "total", "unit")
    total = m.agg(F.count(F.lit(1)).cast("long").alias("total"))
    keyed = []
    for rule, code, name in [("fuente_names", "FUENTE_FINANCIAMIENTO", "FUENTE_FINANCIAMIENTO_NOMBRE"),
                             ("rubro_names", "RUBRO", "RUBRO_NOMBRE")]:
        n = code_name_conflicts(m, code, name).agg(F.count(F.lit(1)).cast("long").alias("affected"))
        keyed.append(n.crossJoin(total).select(F.lit(rule).alias("rule"), "affected", "total",
                                               F.lit("keys").alias("unit")))
    out = rows
    for k in keyed:
        out = out.unionByName(k)
    return out.select("rule", "affected", "total", pct("affected", "total").alias("percentage"), "unit")


def reasonableness_rules(pim_p99: float | None, rec_p99: float | None, amounts: list | None = None) -> list[Rule]:
    """Reasonableness rules; the two 99th-percentile thresholds are literals computed beforehand."""
    pia, pim, rec = amounts or [F.col(a) for a in AMOUNTS]
    rate = F.when(pim > 0, rec / pim * 100)

    def above(v, t):
        return violation(v > F.lit(t)) if t is not None else F.lit(False)

    return [
        Rule("pia_zero", "razonabilidad", violation(pia == 0), "MEDIA"),
        Rule("pim_above_p99", "razonabilidad", above(pim, pim_p99), "MEDIA"),
        Rule("recaudado_above_p99", "razonabilidad", above(rec, rec_p99), "MEDIA"),
        Rule("rate_range", "razonabilidad", violation((rate < 0) | (rate > 150)), "MEDIA"),
    ]


def p99_thresholds(typed: DataFrame) -> tuple[float | None, float | None]:
    """Exact 99th percentiles of the modified budget and the collections, in one batched pass."""
    qs = global_quantiles(typed, {"MONTO_PIM": [0.99], "MONTO_RECAUDADO": [0.99]})
    return qs["MONTO_PIM"][1][0], qs["MONTO_RECAUDADO"][1][0]


def reasonableness_findings(raw: DataFrame) -> DataFrame:
    df = typed_amounts(municipal(raw))
    pim_p99, rec_p99 = p99_thresholds(df)
    found = evaluate_rules(df, reasonableness_rules(pim_p99, rec_p99))
    threshold = (F.when(F.col("rule") == "pim_above_p99", F.lit(pim_p99))
                 .when(F.col("rule") == "recaudado_above_p99", F.lit(rec_p99)).cast("double"))
    return found.select("rule", "affected", "total", "percentage", threshold.alias("threshold"))


def uniqueness_findings(raw: DataFrame) -> DataFrame:
    m = municipal(raw)
    no_lineage = [c for c in m.columns if c not in LINEAGE]
    return duplicate_groups(m, no_lineage, "exact").unionByName(duplicate_groups(m, BUSINESS_KEY, "business_key"))


def validity_findings(raw: DataFrame) -> DataFrame:
    whole = evaluate_rules(raw, validity_table_rules())
    scoped = evaluate_rules(municipal(raw), validity_scoped_rules())
    return whole.unionByName(scoped).select("rule", "affected", "total", "percentage", "scored")


def period_coverage(raw: DataFrame) -> DataFrame:
    return profile.period_coverage(municipal(raw), "ANO_DOC", "MES_DOC", FIRST_YEAR, LAST_YEAR)


def null_profile(raw: DataFrame) -> DataFrame:
    prof = profile.null_profile(municipal(raw))
    crit = F.col("column_name").isin(CRITICAL)
    sev = (F.when(crit & (F.col("missing") > 0), "CRÍTICO")
           .when(F.col("percentage") > 10, "CRÍTICO")
           .when(F.col("percentage") > 2, "MODERADO").otherwise("ACEPTABLE"))
    return prof.select("column_name", "missing", "total", "percentage", crit.alias("critical"), sev.alias("severity"))


# ---- scorecard ------------------------------------------------------------------------------


def all_findings(raw: DataFrame) -> DataFrame:
    """Every revenue rule as a finding row: dimension, rule, affected, total, unit, severity, scored.

    All row rules of the municipal rows share one aggregate (thresholds are
    literals from one batched quantile pass); table-wide rules take another; the
    grouped rules (duplicates, code/name conflicts, period coverage) one shuffle each.
    """
    m = municipal(raw)
    nums = [to_number(a) for a in AMOUNTS]
    pim_p99, rec_p99 = p99_thresholds(typed_amounts(m))
    row_rules = (consistency_row_rules() + integrity_rules() + validity_scoped_rules()
                 + [Rule(f"missing_{c}", "completitud", F.col(c).isNull(), "ALTA", unit="cells") for c in CRITICAL]
                 + accuracy_rules(nums) + reasonableness_rules(pim_p99, rec_p99, nums))
    std = ["dimension", "rule", "affected", "total", "severity", "unit", "scored"]
    rows = evaluate_rules(m, row_rules).select(*std)
    out = rows.unionByName(evaluate_rules(raw, validity_table_rules()).select(*std))
    total = m.agg(F.count(F.lit(1)).cast("long").alias("total"))
    for rule, code, name in [("fuente_names", "FUENTE_FINANCIAMIENTO", "FUENTE_FINANCIAMIENTO_NOMBRE"),
                             ("rubro_names", "RUBRO", "RUBRO_NOMBRE")]:
        n = code_name_conflicts(m, code, name).agg(F.count(F.lit(1)).cast("long").alias("affected"))
        out = out.unionByName(n.crossJoin(total).select(
            F.lit("consistency").alias("dimension"), F.lit(rule).alias("rule"), "affected", "total",
            F.lit("MEDIA").alias("severity"), F.lit("keys").alias("unit"), F.lit(True).alias("scored")))
    no_lineage = [c for c in m.columns if c not in LINEAGE]
    for keys, rule, scored in [(no_lineage, "exact", True), (BUSINESS_KEY, "business_key", True),
                               (["ANO_DOC", "SEC_EJEC", "RUBRO", "GENERICA", "ESPECIFICA_DET"], "classifier_key", False)]:
        out = out.unionByName(duplicate_groups(m, keys, rule).select(
            F.lit("uniqueness").alias("dimension"), "rule", F.col("member_rows").alias("affected"), "total",
            F.lit("MEDIA").alias("severity"), F.lit("rows").alias("unit"), F.lit(scored).alias("scored")))
    cov = period_coverage(raw)
    timely = cov.agg(
        F.coalesce(F.sum(F.when(F.col("out_of_range"), F.col("n_rows"))), F.lit(0)).cast("long").alias("_oor"),
        F.count_if(F.col("absent")).cast("long").alias("_abs"),
        F.count_if(F.col("incomplete")).cast("long").alias("_inc"),
        F.count_if(F.col("low_volume")).cast("long").alias("_low"),
    ).crossJoin(total)
    tim = timely.select("total", F.inline(F.array(
        F.struct(F.lit("year_out_of_range").alias("rule"), F.col("_oor").alias("affected"),
                 F.lit("rows").alias("unit"), F.lit(True).alias("scored")),
        F.struct(F.lit("years_absent").alias("rule"), F.col("_abs").alias("affected"),
                 F.lit("years").alias("unit"), F.lit(True).alias("scored")),
        F.struct(F.lit("years_incomplete").alias("rule"), F.col("_inc").alias("affected"),
                 F.lit("years").alias("unit"), F.lit(True).alias("scored")),
        F.struct(F.lit("years_low_volume").alias("rule"), F.col("_low").alias("affected"),
                 F.lit("years").alias("unit"), F.lit(False).alias("scored")),
    ))).select(F.lit("timeliness").alias("dimension"), "rule", "affected", "total",
               F.lit("MEDIA").alias("severity"), "unit", "scored")
    return out.unionByName(tim)


# ---- jobs ------------------------------------------------------------------------------------


def revenue_accuracy_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of municipal ledger rows breaking each accuracy rule on amounts."""
    return accuracy_findings(ledger(spark, base_dir))


def revenue_null_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing cells per ledger column over municipal rows, with severity."""
    return null_profile(ledger(spark, base_dir))


def revenue_integrity_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed place codes, departments, years, months and missing entity codes."""
    return integrity_findings(ledger(spark, base_dir))


def revenue_consistency_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Level names, file years and classifier names that disagree with their codes."""
    return consistency_findings(ledger(spark, base_dir))


def revenue_reasonableness_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zero opening budgets, amounts above their 99th percentile, execution rates outside 0–150%."""
    return reasonableness_findings(ledger(spark, base_dir))


def revenue_period_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per year: rows, months, and whether the year is out of range, absent, incomplete or low."""
    return period_coverage(ledger(spark, base_dir))


def revenue_uniqueness_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in repeated groups (ignoring lineage, and by business key) with the dedup surplus."""
    return uniqueness_findings(ledger(spark, base_dir))


def revenue_validity_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Invalid levels and level names, headings, funding sources and amount texts."""
    return validity_findings(ledger(spark, base_dir))


def audit_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Eight-dimension scorecard of the ledger: per dimension, its rules, totals and band."""
    return reports.dimension_report(all_findings(ledger(spark, base_dir)))


def revenue_quality_score(spark: SparkSession, base_dir: str) -> DataFrame:
    """Global score: 100 minus the mean rounded dimension percentage, with its verdict."""
    return reports.quality_score(reports.dimension_report(all_findings(ledger(spark, base_dir))))


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

# Amount text read as a number: trimmed, and only when it is a plain number.
_AMOUNT_SQL = ("CASE WHEN regexp_full_match(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'), "
               "'[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?') "
               "THEN CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END")

ACCURACY_FINDINGS_SQL = f"""
WITH m AS (
  SELECT {_AMOUNT_SQL.format(c='MONTO_PIA')} AS pia, {_AMOUNT_SQL.format(c='MONTO_PIM')} AS pim,
         {_AMOUNT_SQL.format(c='MONTO_RECAUDADO')} AS rec
  FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'
), c AS (
  SELECT count(*) AS total,
         count(*) FILTER (WHERE pia < 0) AS a, count(*) FILTER (WHERE pim < 0) AS b,
         count(*) FILTER (WHERE rec < 0) AS c, count(*) FILTER (WHERE pim < pia AND pia > 0) AS d,
         count(*) FILTER (WHERE rec > 2 * pim AND pim > 0) AS e
  FROM m
)
SELECT 'accuracy' AS dimension, rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE affected * 100.0 / total END AS percentage, severity
FROM c, (VALUES ('pia_negative', 'ALTA'), ('pim_negative', 'ALTA'), ('recaudado_negative', 'ALTA'),
                ('pim_below_pia', 'MEDIA'), ('recaudado_over_2x_pim', 'MEDIA')) AS r(rule, severity),
     LATERAL (SELECT CASE rule WHEN 'pia_negative' THEN a WHEN 'pim_negative' THEN b
                               WHEN 'recaudado_negative' THEN c WHEN 'pim_below_pia' THEN d ELSE e END AS affected)
"""

UNIQUENESS_FINDINGS_SQL = """
WITH m AS (SELECT * EXCLUDE (ARCHIVO_ORIGEN, LINEA) FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'),
t AS (SELECT count(*) AS total FROM m),
e AS (SELECT COLUMNS(*), count(*) AS c FROM m GROUP BY ALL),
k AS (SELECT count(*) AS c FROM m GROUP BY ANO_DOC, MES_DOC, SEC_EJEC, RUBRO, FUENTE_FINANCIAMIENTO,
      GENERICA, SUBGENERICA),
s AS (
  SELECT 'exact' AS rule, coalesce(sum(c) FILTER (WHERE c > 1), 0) AS member_rows,
         coalesce(sum(c - 1) FILTER (WHERE c > 1), 0) AS surplus_rows FROM e
  UNION ALL
  SELECT 'business_key', coalesce(sum(c) FILTER (WHERE c > 1), 0), coalesce(sum(c - 1) FILTER (WHERE c > 1), 0)
  FROM k
)
SELECT rule, CAST(member_rows AS BIGINT) AS member_rows, CAST(surplus_rows AS BIGINT) AS surplus_rows,
       CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE member_rows * 100.0 / total END AS percentage
FROM s, t
"""

INTEGRITY_FINDINGS_SQL = f"""
WITH m AS (SELECT * FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'),
c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE {S.UBIGEO} IS NULL OR length({S.UBIGEO}) <> 6) AS ubigeo_length,
    count(*) FILTER (WHERE {S.number('DEPARTAMENTO_EJECUTORA')} IS NULL
                        OR {S.number('DEPARTAMENTO_EJECUTORA')} NOT BETWEEN 1 AND 25) AS department_range,
    count(*) FILTER (WHERE ANO_DOC IS NULL OR ANO_DOC NOT BETWEEN 2012 AND 2026) AS year_range,
    count(*) FILTER (WHERE MES_DOC IS NULL OR MES_DOC NOT BETWEEN 1 AND 12) AS month_range,
    count(*) FILTER (WHERE SEC_EJEC IS NULL OR {S.trimmed('SEC_EJEC')} = '') AS sec_ejec_missing
  FROM m
), u AS (UNPIVOT c ON ubigeo_length, department_range, year_range, month_range, sec_ejec_missing
         INTO NAME rule VALUE affected)
SELECT rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       {S.pct('affected', 'total')} AS percentage FROM u
"""

VALIDITY_FINDINGS_SQL = f"""
WITH a AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE NIVEL_GOBIERNO IS NULL OR NIVEL_GOBIERNO NOT IN ('E', 'R', 'M')) AS level_domain,
    count(*) FILTER (WHERE NIVEL_GOBIERNO_NOMBRE IS NULL OR NIVEL_GOBIERNO_NOMBRE NOT IN
      ('GOBIERNO NACIONAL', 'GOBIERNOS REGIONALES', 'GOBIERNOS LOCALES')) AS level_name_domain
  FROM revenue_ledger
), m AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE RUBRO IS NULL OR NOT regexp_full_match(RUBRO, '\\d{{1,2}}')) AS rubro_format,
    count(*) FILTER (WHERE FUENTE_FINANCIAMIENTO IS NULL
      OR NOT regexp_full_match({S.trimmed('FUENTE_FINANCIAMIENTO')}, '[+-]?\\d+')
      OR TRY_CAST({S.trimmed('FUENTE_FINANCIAMIENTO')} AS BIGINT) NOT BETWEEN 1 AND 5) AS fuente_domain,
    count(*) FILTER (WHERE (MONTO_PIA IS NOT NULL AND {S.trimmed('MONTO_PIA')} <> '' AND {S.number('MONTO_PIA')} IS NULL)
      OR (MONTO_PIM IS NOT NULL AND {S.trimmed('MONTO_PIM')} <> '' AND {S.number('MONTO_PIM')} IS NULL)
      OR (MONTO_RECAUDADO IS NOT NULL AND {S.trimmed('MONTO_RECAUDADO')} <> ''
          AND {S.number('MONTO_RECAUDADO')} IS NULL)) AS amount_text
  FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'
)
SELECT rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       {S.pct('affected', 'total')} AS percentage, scored FROM (
  SELECT 'level_domain' AS rule, level_domain AS affected, total, true AS scored FROM a
  UNION ALL SELECT 'level_name_domain', level_name_domain, total, false FROM a
  UNION ALL SELECT 'rubro_format', rubro_format, total, true FROM m
  UNION ALL SELECT 'fuente_domain', fuente_domain, total, true FROM m
  UNION ALL SELECT 'amount_text', amount_text, total, true FROM m)
"""

CONSISTENCY_FINDINGS_SQL = f"""
WITH m AS (SELECT * FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'),
t AS (SELECT count(*) AS total FROM m),
r AS (
  SELECT 'level_name' AS rule,
         count(*) FILTER (WHERE NIVEL_GOBIERNO_NOMBRE IS NULL OR NIVEL_GOBIERNO_NOMBRE <> 'GOBIERNOS LOCALES') AS affected,
         'rows' AS unit FROM m
  UNION ALL
  SELECT 'file_year', count(*) FILTER (WHERE ANO_DOC IS NULL OR regexp_extract(ARCHIVO_ORIGEN, '\\d{{4}}') = ''
         OR ANO_DOC <> TRY_CAST(regexp_extract(ARCHIVO_ORIGEN, '\\d{{4}}') AS INTEGER)), 'rows' FROM m
  UNION ALL
  SELECT 'fuente_names', (SELECT count(*) FROM (SELECT FUENTE_FINANCIAMIENTO FROM m
         WHERE FUENTE_FINANCIAMIENTO IS NOT NULL GROUP BY 1 HAVING count(DISTINCT FUENTE_FINANCIAMIENTO_NOMBRE) > 1)),
         'keys'
  UNION ALL
  SELECT 'rubro_names', (SELECT count(*) FROM (SELECT RUBRO FROM m
         WHERE RUBRO IS NOT NULL GROUP BY 1 HAVING count(DISTINCT RUBRO_NOMBRE) > 1)), 'keys'
)
SELECT rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       {S.pct('affected', 'total')} AS percentage, unit FROM r, t
"""

REASONABLENESS_FINDINGS_SQL = f"""
WITH m AS (
  SELECT {S.number('MONTO_PIA')} AS pia, {S.number('MONTO_PIM')} AS pim, {S.number('MONTO_RECAUDADO')} AS rec
  FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'
), q AS (SELECT quantile_cont(pim, 0.99) AS p_pim, quantile_cont(rec, 0.99) AS p_rec FROM m),
c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE pia = 0) AS pia_zero,
    count(*) FILTER (WHERE pim > p_pim) AS pim_above_p99, count(*) FILTER (WHERE rec > p_rec) AS recaudado_above_p99,
    count(*) FILTER (WHERE pim > 0 AND (rec / pim * 100 < 0 OR rec / pim * 100 > 150)) AS rate_range,
    any_value(p_pim) AS p_pim, any_value(p_rec) AS p_rec
  FROM m, q
)
SELECT rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       {S.pct('affected', 'total')} AS percentage, threshold FROM (
  SELECT 'pia_zero' AS rule, pia_zero AS affected, total, CAST(NULL AS DOUBLE) AS threshold FROM c
  UNION ALL SELECT 'pim_above_p99', pim_above_p99, total, p_pim FROM c
  UNION ALL SELECT 'recaudado_above_p99', recaudado_above_p99, total, p_rec FROM c
  UNION ALL SELECT 'rate_range', rate_range, total, NULL FROM c)
"""

PERIOD_COVERAGE_SQL = """
WITH m AS (SELECT * FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M' AND ANO_DOC IS NOT NULL),
o AS (SELECT ANO_DOC AS year, count(*) AS n_rows, count(DISTINCT MES_DOC) FILTER (WHERE MES_DOC BETWEEN 1 AND 12) AS n_months
      FROM m GROUP BY 1),
y AS (SELECT CAST(range AS INTEGER) AS year FROM range(2012, 2027) UNION SELECT year FROM o),
c AS (SELECT y.year, coalesce(o.n_rows, 0) AS n_rows, coalesce(o.n_months, 0) AS n_months FROM y LEFT JOIN o USING (year)),
a AS (SELECT avg(n_rows) AS mean_rows FROM c WHERE year BETWEEN 2012 AND 2026 AND n_rows > 0)
SELECT CAST(year AS INTEGER) AS year, CAST(n_rows AS BIGINT) AS n_rows, CAST(n_months AS INTEGER) AS n_months,
       year NOT BETWEEN 2012 AND 2026 AS out_of_range, n_rows = 0 AS absent,
       year BETWEEN 2012 AND 2026 AND n_rows > 0 AND n_months < 12 AS incomplete,
       coalesce(year BETWEEN 2012 AND 2026 AND n_rows > 0 AND n_rows < mean_rows / 2, false) AS low_volume
FROM c, a
"""

NULL_PROFILE_SQL = f"""
WITH m AS (SELECT * FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'),
c AS (SELECT count(*) - count(COLUMNS(*)) FROM m),
u AS (UNPIVOT c ON COLUMNS(*) INTO NAME column_name VALUE missing),
t AS (SELECT count(*) AS total FROM m)
SELECT column_name, CAST(missing AS BIGINT) AS missing, CAST(total AS BIGINT) AS total,
       {S.pct('missing', 'total')} AS percentage, column_name IN ({", ".join(f"'{c}'" for c in CRITICAL)}) AS critical,
       CASE WHEN column_name IN ({", ".join(f"'{c}'" for c in CRITICAL)}) AND missing > 0 THEN 'CRÍTICO'
            WHEN {S.pct('missing', 'total')} > 10 THEN 'CRÍTICO'
            WHEN {S.pct('missing', 'total')} > 2 THEN 'MODERADO' ELSE 'ACEPTABLE' END AS severity
FROM u, t
"""
