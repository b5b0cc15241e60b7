"""Eight-dimension audit of the property-tax survey (long question/answer rows)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.functions.columns import full_match, is_blank, parse_day_first, parse_iso_then_day_first
from tambo.operators import reports
from tambo.operators.rules import Rule, check_range, duplicate_groups, evaluate_rules, violation
from tambo.sources.io import MISSING_MARKS, read_delimited
from tambo.sources.tables import SURVEY, read_table

IDS = ["SEC_EJEC", "FORMULARIO_ID", "PREGUNTA_ID", "RESPUESTA_ID"]
CLEANING_KEY = ["SEC_EJEC", "ANO_APLICACION", "PREGUNTA_ID"]
REPORT_KEY = ["SEC_EJEC", "FORMULARIO_ID", "ANO_ESTADISTICA", "MES_ESTADISTICA", "PREGUNTA_ID", "RESPUESTA_ID"]
FORM_KEY = ["SEC_EJEC", "FORMULARIO_ID_1", "PREGUNTA_ID", "RESPUESTA_ID"]
# Lower-cased e-mail address shape.
EMAIL_PATTERN = r"[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}"
SURVEY_YEAR = 2022


#: The columns that audits work on, and their types.
WORKING_COLUMNS = {"SEC_EJEC": "bigint", "ANO_APLICACION": "int", "ANO_ESTADISTICA": "int", "MES_ESTADISTICA": "int",
                   "FORMULARIO_ID": "bigint", "PREGUNTA_ID": "bigint", "RESPUESTA_ID": "bigint", "RESPUESTA_TEXTO": "string",
                   "RESPUESTA_DECIMAL": "double", "RESPUESTA_ENTERO": "double"}


def survey(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SURVEY)


def read_survey_export(spark: SparkSession, path: str) -> DataFrame:
    """The survey's working columns from its comma-separated export. A single space also stands for no value there."""
    return read_delimited(spark, path, types=WORKING_COLUMNS, missing=[*MISSING_MARKS, " "])


def rule_catalog() -> list[Rule]:
    dec, ent = F.col("RESPUESTA_DECIMAL"), F.col("RESPUESTA_ENTERO")
    id_bad = F.lit(False)
    for c in IDS:
        id_bad = id_bad | F.coalesce(F.col(c) <= 0, F.lit(False))
    return [
        Rule("year_not_2022", "exactitud", violation(F.col("ANO_APLICACION") != SURVEY_YEAR, True), "ALTA"),
        Rule("month_range", "exactitud", check_range("MES_ESTADISTICA", 1, 12, on_null=True), "MEDIA"),
        Rule("decimal_negative", "exactitud", violation(dec < 0), "ALTA"),
        Rule("entero_negative", "exactitud", violation(ent < 0), "ALTA"),
        Rule("id_not_positive", "integridad", id_bad, "ALTA"),
        Rule("stat_year_range", "razonabilidad", check_range("ANO_ESTADISTICA", 2000, 2030), "MEDIA"),
        Rule("periodo_not_positive", "razonabilidad", violation(F.col("PERIODO") <= 0), "MEDIA"),
        Rule("answer_huge", "razonabilidad",
             violation((F.abs(dec) > 1_000_000) | (F.abs(ent) > 1_000_000)), "MEDIA"),
    ]


def consistency_rules() -> list[Rule]:
    flag = F.col("IND_RESOL_ALCAL_ADJUNTO")
    date_ok = parse_day_first("FECHA_RESOL_ALCAL_ADJUNTO").isNotNull()
    return [
        Rule("flag_without_date", "consistencia", violation((flag == "A") & ~date_ok), "MEDIA"),
        Rule("date_without_flag", "consistencia", date_ok & violation(flag != "A", True), "MEDIA"),
        Rule("year_desc", "consistencia",
             violation(F.col("ANO_ESTADISTICA") != F.col("ANO_ESTADISTICA_DESC"), True), "MEDIA"),
        Rule("flag_domain", "consistencia", violation(~flag.isin("A", "P"), True), "MEDIA"),
    ]


def timeliness_rules() -> list[Rule]:
    created = parse_iso_then_day_first("USUARIO_CREACION_FECHA")
    answer = parse_day_first("RESPUESTA_FECHA")
    resol = parse_day_first("FECHA_RESOL_ALCAL_ADJUNTO")
    return [
        Rule("creation_unparseable", "oportunidad", created.isNull(), "ALTA"),
        Rule("answer_before_creation", "oportunidad", violation(answer < created), "MEDIA"),
        Rule("resolution_before_creation", "oportunidad", violation(resol < created), "MEDIA"),
    ]


def validity_rules() -> list[Rule]:
    mail = F.col("CORREO")
    return [
        Rule("email_format", "validez", ~is_blank(mail) & ~full_match(F.lower(mail), EMAIL_PATTERN), "BAJA"),
        Rule("flag_domain", "validez", violation(~F.col("IND_RESOL_ALCAL_ADJUNTO").isin("A", "P"), True), "MEDIA"),
        Rule("record_state", "validez", violation(~((F.col("ESTADO_REGISTRO") == "A")
                                                    & (F.col("ESTADO_REGISTRO_1") == "A")), True), "MEDIA"),
    ]


def completeness_rules(df: DataFrame) -> list[Rule]:
    return [Rule(f"missing_{c}", "completitud",
                 is_blank(c) if dict(df.dtypes)[c] == "string" else F.col(c).isNull(), "MEDIA", unit="cells")
            for c in df.columns]


def uniqueness(df: DataFrame) -> DataFrame:
    parts = [
        duplicate_groups(df, df.columns, "whole_row").withColumn("scored", F.lit(True)),
        duplicate_groups(df, REPORT_KEY, "report_key").withColumn("scored", F.lit(False)),
        duplicate_groups(df, FORM_KEY, "form_key").withColumn("scored", F.lit(False)),
        duplicate_groups(df, CLEANING_KEY, "cleaning_key").withColumn("scored", F.lit(False)),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def all_findings(df: DataFrame) -> DataFrame:
    rules = completeness_rules(df) + rule_catalog() + consistency_rules() + timeliness_rules() + validity_rules()
    found = evaluate_rules(df, rules).select("dimension", "rule", "affected", "total", "severity", "unit", "scored")
    uniq = uniqueness(df).select(F.lit("uniqueness").alias("dimension"), "rule", F.col("member_rows").alias("affected"),
                                 "total", F.lit("MEDIA").alias("severity"), F.lit("rows").alias("unit"), "scored")
    return found.unionByName(uniq)


def _plain(found: DataFrame, with_dimension: bool = False) -> DataFrame:
    cols = (["dimension"] if with_dimension else []) + ["rule", "affected", "total", "percentage"]
    return found.select(*cols)


# ---- jobs ------------------------------------------------------------------------------------


def survey_rule_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Accuracy, integrity and reasonableness rule counts of the survey."""
    return _plain(evaluate_rules(survey(spark, base_dir), rule_catalog()), with_dimension=True)


def survey_consistency_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Resolution flags and dates that disagree; statistic years differing from their description."""
    return _plain(evaluate_rules(survey(spark, base_dir), consistency_rules()))


def survey_timeliness_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unreadable creation times; answers or resolutions dated before creation."""
    return _plain(evaluate_rules(survey(spark, base_dir), timeliness_rules()))


def survey_validity_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Malformed e-mails, invalid resolution flags, inactive record states."""
    return _plain(evaluate_rules(survey(spark, base_dir), validity_rules()))


def survey_uniqueness_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in repeated groups for whole rows and three reported keys; whole rows are scored."""
    return uniqueness(survey(spark, base_dir))


def audit_survey(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey scorecard: every rule summed per dimension with bands."""
    return reports.dimension_report(all_findings(survey(spark, base_dir)))


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

SURVEY_RULE_FINDINGS_SQL = """
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE ANO_APLICACION IS NULL OR ANO_APLICACION <> 2022) AS year_not_2022,
    count(*) FILTER (WHERE MES_ESTADISTICA IS NULL OR MES_ESTADISTICA NOT BETWEEN 1 AND 12) AS month_range,
    count(*) FILTER (WHERE RESPUESTA_DECIMAL < 0) AS decimal_negative,
    count(*) FILTER (WHERE RESPUESTA_ENTERO < 0) AS entero_negative,
    count(*) FILTER (WHERE SEC_EJEC <= 0 OR FORMULARIO_ID <= 0 OR PREGUNTA_ID <= 0 OR RESPUESTA_ID <= 0)
      AS id_not_positive,
    count(*) FILTER (WHERE ANO_ESTADISTICA NOT BETWEEN 2000 AND 2030) AS stat_year_range,
    count(*) FILTER (WHERE PERIODO <= 0) AS periodo_not_positive,
    count(*) FILTER (WHERE abs(RESPUESTA_DECIMAL) > 1000000 OR abs(RESPUESTA_ENTERO) > 1000000) AS answer_huge
  FROM tax_survey
), u AS (
  UNPIVOT c ON year_not_2022, month_range, decimal_negative, entero_negative, id_not_positive,
               stat_year_range, periodo_not_positive, answer_huge INTO NAME rule VALUE affected
)
SELECT CASE WHEN rule IN ('year_not_2022', 'month_range', 'decimal_negative', 'entero_negative') THEN 'accuracy'
            WHEN rule = 'id_not_positive' THEN 'integrity' ELSE 'reasonableness' END AS dimension,
       rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE affected * 100.0 / total END AS percentage
FROM u
"""

_DAY_FIRST_SQL = ("try_strptime({c}, ['%d/%m/%Y', '%d/%m/%Y %H:%M:%S'])")

VALIDITY_FINDINGS_SQL = """
WITH c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE CORREO IS NOT NULL AND regexp_replace(CORREO, '^\\s+|\\s+$', '', 'g') <> ''
      AND NOT regexp_full_match(lower(CORREO), '[a-z0-9._%+-]+@[a-z0-9.-]+\\.[a-z]{2,}')) AS email_format,
    count(*) FILTER (WHERE IND_RESOL_ALCAL_ADJUNTO IS NULL OR IND_RESOL_ALCAL_ADJUNTO NOT IN ('A', 'P')) AS flag_domain,
    count(*) FILTER (WHERE ESTADO_REGISTRO IS NULL OR ESTADO_REGISTRO <> 'A' OR ESTADO_REGISTRO_1 IS NULL
      OR ESTADO_REGISTRO_1 <> 'A') AS record_state
  FROM tax_survey
), u AS (UNPIVOT c ON email_format, flag_domain, record_state INTO NAME rule VALUE affected)
SELECT rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE affected * 100.0 / total END AS percentage FROM u
"""

CONSISTENCY_FINDINGS_SQL = f"""
WITH d AS (SELECT *, {_DAY_FIRST_SQL.format(c='FECHA_RESOL_ALCAL_ADJUNTO')} AS fr FROM tax_survey),
c AS (
  SELECT count(*) AS total,
    count(*) FILTER (WHERE IND_RESOL_ALCAL_ADJUNTO = 'A' AND fr IS NULL) AS flag_without_date,
    count(*) FILTER (WHERE fr IS NOT NULL AND (IND_RESOL_ALCAL_ADJUNTO IS NULL OR IND_RESOL_ALCAL_ADJUNTO <> 'A'))
      AS date_without_flag,
    count(*) FILTER (WHERE ANO_ESTADISTICA IS NULL OR ANO_ESTADISTICA_DESC IS NULL
      OR ANO_ESTADISTICA <> ANO_ESTADISTICA_DESC) AS year_desc,
    count(*) FILTER (WHERE IND_RESOL_ALCAL_ADJUNTO IS NULL OR IND_RESOL_ALCAL_ADJUNTO NOT IN ('A', 'P')) AS flag_domain
  FROM d
), u AS (UNPIVOT c ON flag_without_date, date_without_flag, year_desc, flag_domain INTO NAME rule VALUE affected)
SELECT rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE affected * 100.0 / total END AS percentage FROM u
"""

TIMELINESS_FINDINGS_SQL = f"""
WITH d AS (
  SELECT coalesce(try_strptime(USUARIO_CREACION_FECHA, '%Y-%m-%d %H:%M:%S'),
                  {_DAY_FIRST_SQL.format(c='USUARIO_CREACION_FECHA')}) AS cr,
         {_DAY_FIRST_SQL.format(c='RESPUESTA_FECHA')} AS ans, {_DAY_FIRST_SQL.format(c='FECHA_RESOL_ALCAL_ADJUNTO')} AS res
  FROM tax_survey
), c AS (
  SELECT count(*) AS total, count(*) FILTER (WHERE cr IS NULL) AS creation_unparseable,
    count(*) FILTER (WHERE ans < cr) AS answer_before_creation,
    count(*) FILTER (WHERE res < cr) AS resolution_before_creation
  FROM d
), u AS (UNPIVOT c ON creation_unparseable, answer_before_creation, resolution_before_creation
         INTO NAME rule VALUE affected)
SELECT rule, CAST(affected AS BIGINT) AS affected, CAST(total AS BIGINT) AS total,
       CASE WHEN total = 0 THEN 0.0 ELSE affected * 100.0 / total END AS percentage FROM u
"""

UNIQUENESS_FINDINGS_SQL = "\nUNION ALL\n".join(f"""
SELECT '{rule}' AS rule, CAST(coalesce(sum(c) FILTER (WHERE c > 1), 0) AS BIGINT) AS member_rows,
       CAST(coalesce(sum(c - 1) FILTER (WHERE c > 1), 0) AS BIGINT) AS surplus_rows, CAST(sum(c) AS BIGINT) AS total,
       CASE WHEN sum(c) = 0 THEN 0.0 ELSE coalesce(sum(c) FILTER (WHERE c > 1), 0) * 100.0 / sum(c) END AS percentage,
       {scored} AS scored
FROM (SELECT {keys}, count(*) AS c FROM tax_survey GROUP BY ALL)""" for rule, keys, scored in [
    ("whole_row", "COLUMNS(*)", "true"), ("report_key", ", ".join(REPORT_KEY), "false"),
    ("form_key", ", ".join(FORM_KEY), "false"), ("cleaning_key", ", ".join(CLEANING_KEY), "false")])
