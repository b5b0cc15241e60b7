"""Profiles, chart data, review samples and dashboard figures of the revenue ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tambo.functions.columns import full_match, normalize_code, to_money, to_number, trim_ws
from tambo.functions import sql_text as S
from tambo.operators import profile
from tambo.operators.quantiles import approx_quantiles
from tambo.operators.rules import code_name_conflicts
from tambo.plans.ledger_common import AMOUNTS, FIRST_YEAR, LAST_YEAR, ledger, municipal_ledger, typed_amounts
from tambo.plans.revenue_audit import accuracy_rules

VALID_DEPARTMENTS = [f"{i:02d}" for i in range(1, 26)]
CLASSIFIER_PAIRS = [("FUENTE_FINANCIAMIENTO", "FUENTE_FINANCIAMIENTO_NOMBRE"), ("RUBRO", "RUBRO_NOMBRE"),
                    ("GENERICA", "GENERICA_NOMBRE"), ("SUBGENERICA", "SUBGENERICA_NOMBRE")]


def execution_rate_raw() -> F.Column:
    """Collected over modified budget, in percent, unrounded; NULL unless the budget is positive."""
    return F.when(F.col("MONTO_PIM") > 0, F.col("MONTO_RECAUDADO") / F.col("MONTO_PIM") * 100)


def revenue_table_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per column of the raw ledger: stored type, non-NULL and distinct counts, min and max."""
    return profile.table_summary(ledger(spark, base_dir))


def revenue_amount_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max of the three amounts."""
    return profile.describe_numeric(typed_amounts(municipal_ledger(spark, base_dir)), AMOUNTS)


def revenue_rate_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Thirty 5-point bins of the execution rate over 0–150 %, empty bins included."""
    df = typed_amounts(municipal_ledger(spark, base_dir))
    return profile.histogram(df, execution_rate_raw(), 30, 0.0, 150.0)


def revenue_box_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Box-plot figures of the three amounts: quartiles, 1.5 IQR whiskers, outlier counts."""
    return profile.box_stats(typed_amounts(municipal_ledger(spark, base_dir)), AMOUNTS)


def revenue_rubro_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency and share of each stored heading code, and whether its format is valid."""
    out = profile.value_counts(municipal_ledger(spark, base_dir), "RUBRO", valid=full_match("RUBRO", r"\d{1,2}"))
    return out.select("RUBRO", "count", "share", "valid")


def revenue_department_values_outside(spark: SparkSession, base_dir: str) -> DataFrame:
    """Normalized department codes outside 01–25, with their row counts."""
    code = normalize_code("DEPARTAMENTO_EJECUTORA", 2)
    m = municipal_ledger(spark, base_dir).select(code.alias("code")).where(F.col("code").isNotNull())
    # The allowed set is a 25-element literal list, so the anti-join is a simple filter.
    return m.where(~F.col("code").isin(VALID_DEPARTMENTS)).groupBy("code").agg(
        F.count(F.lit(1)).cast("long").alias("count"))


def revenue_code_name_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Classifier codes carrying two or more distinct names, per classifier."""
    m = municipal_ledger(spark, base_dir)
    out = None
    for code, name in CLASSIFIER_PAIRS:
        part = code_name_conflicts(m, code, name).select(F.lit(code).alias("code_column"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def revenue_sample_violations(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """For each accuracy rule, its first `n` offending rows in file order.

    Rows are exploded into (rule, row) pairs; the per-rule row_number limit is
    applied before and after the shuffle (window group limit), so at most n rows
    per rule and partition are moved.
    """
    raw = municipal_ledger(spark, base_dir)
    typed = typed_amounts(raw.select(*[F.col(a).alias(f"_{a}") for a in AMOUNTS], *raw.columns))
    rules = accuracy_rules()
    failed = F.filter(F.array(*[F.when(r.predicate, F.lit(r.name)) for r in rules]), lambda x: x.isNotNull())
    pairs = typed.select(F.explode(failed).alias("rule"), "ARCHIVO_ORIGEN", "LINEA", "SEC_EJEC",
                         *[F.col(f"_{a}").alias(a) for a in AMOUNTS])
    w = Window.partitionBy("rule").orderBy("ARCHIVO_ORIGEN", "LINEA")
    return pairs.withColumn("position", F.row_number().over(w).cast("int")).where(F.col("position") <= n).select(
        "rule", "position", "ARCHIVO_ORIGEN", "LINEA", "SEC_EJEC", *AMOUNTS)


def revenue_quantiles_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch quartiles and 99th percentile of collected revenue per year, exact counts.

    A fixed-size sketch per year: memory does not grow with the ledger.
    """
    df = municipal_ledger(spark, base_dir).where(F.col("ANO_DOC").isNotNull()).select(
        F.col("ANO_DOC").cast("int").alias("year"), to_number("MONTO_RECAUDADO").alias("v"))
    return approx_quantiles(df, "v", [0.25, 0.5, 0.75, 0.99], by=["year"], accuracy=10000,
                            names=["q25", "q50", "q75", "q99"])


def revenue_distinct_entities_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sketch count of distinct entities per year and level (stored, NULL its own group)."""
    entity = trim_ws("SEC_EJEC")
    ent = F.when(entity != "", entity)
    return ledger(spark, base_dir).where(F.col("ANO_DOC").isNotNull()).groupBy(
        F.col("ANO_DOC").cast("int").alias("year"), "NIVEL_GOBIERNO").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.approx_count_distinct(ent, 0.005).cast("long").alias("entities"))


def top_entities_by_collected(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """Per year 2012–2026, the k municipal entities with the largest collections."""
    m = municipal_ledger(spark, base_dir).select(
        F.col("ANO_DOC").cast("int").alias("year"), trim_ws("SEC_EJEC").alias("SEC_EJEC"),
        to_number("MONTO_RECAUDADO").alias("v"))
    m = m.where(F.col("year").between(FIRST_YEAR, LAST_YEAR) & F.col("SEC_EJEC").isNotNull()
                & (F.col("SEC_EJEC") != ""))
    per = m.groupBy("year", "SEC_EJEC").agg(F.sum("v").alias("recaudado"),
                                             F.count(F.lit(1)).cast("long").alias("n_rows"))
    per = per.where(F.col("recaudado").isNotNull())
    w = Window.partitionBy("year").orderBy(F.desc("recaudado"), F.asc("SEC_EJEC"))
    return per.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k).select(
        "year", "rank", "SEC_EJEC", "recaudado", "n_rows")


def department_year_figures(df: DataFrame) -> DataFrame:
    """Sums of the three amounts (decimal, rounded half to even per row) and the rate, by year and department."""
    valid_month = F.col("MES_DOC").between(1, 12) & F.col("ANO_DOC").isNotNull()
    keyed = df.select(
        F.when(valid_month, F.col("ANO_DOC")).otherwise(F.lit(0)).cast("int").alias("anio"),
        F.coalesce(normalize_code("DEPARTAMENTO_EJECUTORA", 2), F.lit("00")).alias("departamento"),
        *[to_money(F.coalesce(to_number(a), F.lit(0.0))).alias(a) for a in AMOUNTS])
    out = keyed.groupBy("anio", "departamento").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.sum("MONTO_PIA").cast("decimal(38,2)").alias("pia"),
        F.sum("MONTO_PIM").cast("decimal(38,2)").alias("pim"),
        F.sum("MONTO_RECAUDADO").cast("decimal(38,2)").alias("recaudado"))
    return out.withColumn("tasa", F.when(F.col("pim") > 0, F.col("recaudado").cast("double")
                                         / F.col("pim").cast("double") * 100))


def mart_revenue_by_department_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dashboard figures: budgets, collections and execution rate by year and department."""
    return department_year_figures(municipal_ledger(spark, base_dir))



# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

TOP_ENTITIES_BY_COLLECTED_SQL = """
WITH m AS (
  SELECT CAST(ANO_DOC AS INTEGER) AS year, regexp_replace(SEC_EJEC, '^\\s+|\\s+$', '', 'g') AS ent,
         CASE WHEN regexp_full_match(regexp_replace(MONTO_RECAUDADO, '^\\s+|\\s+$', '', 'g'),
                                     '[+-]?\\d+(\\.\\d+)?([eE][+-]?\\d+)?')
              THEN CAST(regexp_replace(MONTO_RECAUDADO, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS v
  FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M' AND ANO_DOC BETWEEN 2012 AND 2026
), g AS (
  SELECT year, ent AS SEC_EJEC, sum(v) AS recaudado, CAST(count(*) AS BIGINT) AS n_rows
  FROM m WHERE ent IS NOT NULL AND ent <> '' GROUP BY 1, 2 HAVING sum(v) IS NOT NULL
)
SELECT year, CAST(rank AS INTEGER) AS rank, SEC_EJEC, recaudado, n_rows FROM (
  SELECT *, row_number() OVER (PARTITION BY year ORDER BY recaudado DESC, SEC_EJEC) AS rank FROM g
) WHERE rank <= 10
"""

DEPARTMENT_VALUES_OUTSIDE_SQL = """
WITH m AS (
  SELECT regexp_replace(regexp_replace(DEPARTAMENTO_EJECUTORA, '^\\s+|\\s+$', '', 'g'), '\\.0$', '') AS t
  FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M' AND DEPARTAMENTO_EJECUTORA IS NOT NULL
), c AS (SELECT CASE WHEN length(t) >= 2 THEN t ELSE lpad(t, 2, '0') END AS code FROM m)
SELECT code, CAST(count(*) AS BIGINT) AS count FROM c
WHERE code NOT IN ('01','02','03','04','05','06','07','08','09','10','11','12','13','14','15','16','17','18',
                   '19','20','21','22','23','24','25')
GROUP BY code
"""

AMOUNT_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{a}' AS amount, CAST(count(v) AS BIGINT) AS n, avg(v) AS mean, stddev_samp(v) AS stddev, min(v) AS min,
       quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.5) AS median, quantile_cont(v, 0.75) AS q3, max(v) AS max
FROM (SELECT {S.number(a)} AS v FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M')""" for a in AMOUNTS)

RUBRO_COUNTS_SQL = """
WITH c AS (SELECT RUBRO, count(*) AS n FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M' AND RUBRO IS NOT NULL GROUP BY 1)
SELECT RUBRO, CAST(n AS BIGINT) AS count, n * 100.0 / sum(n) OVER () AS share,
       regexp_full_match(RUBRO, '\\d{1,2}') AS valid FROM c
"""

CODE_NAME_CONFLICTS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{code}' AS code_column, {code} AS code, CAST(count(DISTINCT {name}) AS INTEGER) AS n_names,
       list_sort(list(DISTINCT {name}) FILTER (WHERE {name} IS NOT NULL)) AS names, CAST(count(*) AS BIGINT) AS n_rows
FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M' AND {code} IS NOT NULL
GROUP BY {code} HAVING count(DISTINCT {name}) >= 2""" for code, name in CLASSIFIER_PAIRS)

DEPARTMENT_YEAR_FIGURES_SQL = f"""
WITH m AS (
  SELECT CASE WHEN MES_DOC BETWEEN 1 AND 12 AND ANO_DOC IS NOT NULL THEN ANO_DOC ELSE 0 END AS anio,
         coalesce({S.code('DEPARTAMENTO_EJECUTORA', 2)}, '00') AS departamento,
         CAST(round_even(coalesce({S.number('MONTO_PIA')}, 0), 2) AS DECIMAL(38,2)) AS pia,
         CAST(round_even(coalesce({S.number('MONTO_PIM')}, 0), 2) AS DECIMAL(38,2)) AS pim,
         CAST(round_even(coalesce({S.number('MONTO_RECAUDADO')}, 0), 2) AS DECIMAL(38,2)) AS rec
  FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'
)
SELECT CAST(anio AS INTEGER) AS anio, departamento, CAST(count(*) AS BIGINT) AS rows,
       CAST(sum(pia) AS DECIMAL(38,2)) AS pia, CAST(sum(pim) AS DECIMAL(38,2)) AS pim,
       CAST(sum(rec) AS DECIMAL(38,2)) AS recaudado,
       CASE WHEN sum(pim) > 0 THEN CAST(sum(rec) AS DOUBLE) / CAST(sum(pim) AS DOUBLE) * 100 END AS tasa
FROM m GROUP BY 1, 2
"""

RATE_HISTOGRAM_SQL = f"""
WITH m AS (
  SELECT CASE WHEN {S.number('MONTO_PIM')} > 0 THEN {S.number('MONTO_RECAUDADO')} / {S.number('MONTO_PIM')} * 100 END AS r
  FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'
), b AS (SELECT least(CAST(floor(r / 5) AS INTEGER) + 1, 30) AS bin, count(*) AS n FROM m
         WHERE r IS NOT NULL AND r BETWEEN 0 AND 150 GROUP BY 1)
SELECT CAST(range AS INTEGER) AS bin, (range - 1) * 5.0 AS lower, range * 5.0 AS upper,
       CAST(coalesce(n, 0) AS BIGINT) AS count
FROM range(1, 31) LEFT JOIN b ON b.bin = range
"""

BOX_STATS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{a}' AS amount, q1, med AS median, q3, q3 - q1 AS iqr,
       min(v) FILTER (WHERE v >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
       max(v) FILTER (WHERE v <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
       CAST(count(*) FILTER (WHERE v < q1 - 1.5 * (q3 - q1)) AS BIGINT) AS outliers_low,
       CAST(count(*) FILTER (WHERE v > q3 + 1.5 * (q3 - q1)) AS BIGINT) AS outliers_high
FROM (SELECT {S.number(a)} AS v FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M') x,
     (SELECT quantile_cont({S.number(a)}, 0.25) AS q1, quantile_cont({S.number(a)}, 0.5) AS med,
             quantile_cont({S.number(a)}, 0.75) AS q3 FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M') q
WHERE v IS NOT NULL GROUP BY q1, med, q3""" for a in AMOUNTS)

SAMPLE_VIOLATIONS_SQL = f"""
WITH m AS (
  SELECT ARCHIVO_ORIGEN, LINEA, SEC_EJEC, MONTO_PIA, MONTO_PIM, MONTO_RECAUDADO, {S.number('MONTO_PIA')} AS pia,
         {S.number('MONTO_PIM')} AS pim, {S.number('MONTO_RECAUDADO')} AS rec
  FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'
), r AS (
  SELECT 'pia_negative' AS rule, * FROM m WHERE pia < 0
  UNION ALL SELECT 'pim_negative', * FROM m WHERE pim < 0
  UNION ALL SELECT 'recaudado_negative', * FROM m WHERE rec < 0
  UNION ALL SELECT 'pim_below_pia', * FROM m WHERE pim < pia AND pia > 0
  UNION ALL SELECT 'recaudado_over_2x_pim', * FROM m WHERE rec > 2 * pim AND pim > 0
)
SELECT rule, CAST(row_number() OVER (PARTITION BY rule ORDER BY ARCHIVO_ORIGEN, LINEA) AS INTEGER) AS position,
       ARCHIVO_ORIGEN, LINEA, SEC_EJEC, MONTO_PIA, MONTO_PIM, MONTO_RECAUDADO
FROM r QUALIFY position <= 5
"""
