"""Single cleaning operations as jobs: typing, deduplication, imputation, repairs, outliers.

Each job applies one operator of `tambo.operators.clean` to a landed table and
returns row-grain results with flags telling which rows were changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.functions.columns import (
    NUMBER_PATTERN, full_match, is_blank, normalize_text, parse_day_first,
    parse_iso_then_day_first, trim_ws,
)
from tambo.functions import sql_text as S
from tambo.operators import clean
from tambo.plans.ledger_common import (
    AMOUNTS, BUSINESS_KEY, LINEAGE, ledger, municipal_ledger, typed_amounts,
)
from tambo.plans.registry_audit import registry
from tambo.plans.survey_audit import survey
from tambo.sources.io import publish_table

# ---- revenue ledger -------------------------------------------------------------------------


def typed_ledger_frame(raw: DataFrame) -> DataFrame:
    """Blank text to NULL (other text kept as stored), lenient amounts, and a bad-amount count."""
    string_cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string"
                   and f.name not in AMOUNTS + LINEAGE]
    bad = sum(((~is_blank(a) & ~F.coalesce(full_match(trim_ws(a), NUMBER_PATTERN), F.lit(False))).cast("int")
               for a in AMOUNTS), F.lit(0))
    out = raw.withColumn("bad_amounts", bad.cast("int"))
    out = out.withColumns({c: F.when(~is_blank(c), F.col(c)) for c in string_cols})
    return typed_amounts(out)


def typed_ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ledger with declared types: lenient amounts, blank text as NULL, lineage kept.

    The number of rows with unreadable amounts is stored as `typed_ledger_log`.
    """
    out = typed_ledger_frame(ledger(spark, base_dir))
    publish_table(unreadable_amount_rows(out).coalesce(1), "typed_ledger_log")
    return out


def unreadable_amount_rows(df: DataFrame) -> DataFrame:
    """Report of the typed ledger: rows with at least one unreadable amount, and cells."""
    return df.agg(F.count_if(F.col("bad_amounts") > 0).cast("long").alias("rows_with_bad_amounts"),
                  F.sum("bad_amounts").cast("long").alias("bad_amount_cells"),
                  F.count(F.lit(1)).cast("long").alias("rows"))


def revenue_mark_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag rows repeating another apart from lineage, and which copies a keep-first dedup removes."""
    m = municipal_ledger(spark, base_dir, stored_order=True)
    keys = [c for c in m.columns if c not in LINEAGE + ["_file", "_pos"]]
    marked = clean.mark_duplicates(m, keys, LINEAGE, tie_break=["_file", "_pos"])
    return marked.select(*LINEAGE, "group_size", "is_member", "is_surplus")


def revenue_dedup_business_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """First row per business key in file order; later rows with the same key are dropped.

    The numbers of rows in, kept and removed are stored as `business_key_dedup_log`.
    """
    m = municipal_ledger(spark, base_dir)
    publish_table(business_key_dedup_report(spark, base_dir).coalesce(1), "business_key_dedup_log")
    return clean.dedup_keep_first(m, BUSINESS_KEY, LINEAGE)


def business_key_dedup_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows in, rows kept and rows removed by the business-key deduplication."""
    m = municipal_ledger(spark, base_dir)
    kept = m.select(*BUSINESS_KEY).distinct().agg(F.count(F.lit(1)).cast("long").alias("rows_out"))
    return m.agg(F.count(F.lit(1)).cast("long").alias("rows_in")).crossJoin(kept).withColumn(
        "rows_removed", F.col("rows_in") - F.col("rows_out"))


def revenue_impute_group_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing opening and modified budgets from the median of their heading and year, else 0."""
    df = typed_amounts(municipal_ledger(spark, base_dir)).select(*LINEAGE, "RUBRO", "ANO_DOC", "MONTO_PIA", "MONTO_PIM")
    df = clean.impute_group_medians(df, ["MONTO_PIA", "MONTO_PIM"], ["RUBRO", "ANO_DOC"],
                                    flags={"MONTO_PIA": "pia_imputed", "MONTO_PIM": "pim_imputed"})
    return df.select(*LINEAGE, "RUBRO", "ANO_DOC", "MONTO_PIA", "MONTO_PIM", "pia_imputed", "pim_imputed")


def revenue_repair_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Negative collections from the median non-negative amount of their heading and entity, else 0."""
    df = typed_amounts(municipal_ledger(spark, base_dir)).select(*LINEAGE, "RUBRO", "SEC_EJEC", "MONTO_RECAUDADO")
    return clean.repair_negatives(df, "MONTO_RECAUDADO", ["RUBRO", "SEC_EJEC"], flag="repaired").select(
        *LINEAGE, "RUBRO", "SEC_EJEC", "MONTO_RECAUDADO", "repaired")


def revenue_repair_floor(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raise the modified budget to the opening budget where it is lower and the opening is positive."""
    df = typed_amounts(municipal_ledger(spark, base_dir)).select(*LINEAGE, "MONTO_PIA", "MONTO_PIM")
    return clean.repair_floor(df, "MONTO_PIM", "MONTO_PIA", flag="raised")


def revenue_fill_entity_name(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing entity names from the 'EJECUTORA_' + entity-code template."""
    df = municipal_ledger(spark, base_dir).select(*LINEAGE, "SEC_EJEC", "EJECUTORA_NOMBRE")
    return clean.fill_from_template(df, "EJECUTORA_NOMBRE", "EJECUTORA_", "SEC_EJEC", flag="filled")


def revenue_outliers_iqr_flag(spark: SparkSession, base_dir: str, k: float = 6.0) -> DataFrame:
    """0/1 flags for modified budget and collections above q3 + k IQR."""
    df = typed_amounts(municipal_ledger(spark, base_dir)).select(*LINEAGE, "MONTO_PIM", "MONTO_RECAUDADO")
    return clean.outliers_iqr_flag(df, ["MONTO_PIM", "MONTO_RECAUDADO"], k)


def revenue_outliers_iqr_by_heading(spark: SparkSession, base_dir: str, k: float = 6.0) -> DataFrame:
    """Modified budgets and collections that are outliers within their own revenue heading, with the limits applied."""
    amounts = ["MONTO_PIM", "MONTO_RECAUDADO"]
    df = typed_amounts(municipal_ledger(spark, base_dir)).select(*LINEAGE, "RUBRO", *amounts)
    return clean.outliers_iqr_by_group(df, amounts, ["RUBRO"], k).select(
        *LINEAGE, "RUBRO", *[f"{kind}{a}" for kind in ("", "LIMITE_", "OUTLIER_") for a in amounts])


def drop_counts(df: DataFrame, fences: list[tuple[str, float | None]]) -> DataFrame:
    """For each pass of an outlier drop: its column, upper fence, rows in and rows dropped. All from one aggregate."""
    left, counts = F.lit(True), [F.count(F.lit(1))]
    for c, fence in fences:
        over = F.coalesce(F.col(c) > F.lit(fence).cast("double"), F.lit(False))
        counts.append(F.count_if(left & over))
        left = left & ~over
    n, *dropped = df.agg(*counts).first()
    return df.sparkSession.createDataFrame([(c, fence, n - sum(dropped[:i]), dropped[i]) for i, (c, fence) in enumerate(fences)],
                                           "column string, fence double, rows_in long, rows_dropped long")


def drop_outliers(spark: SparkSession, base_dir: str, k: float) -> tuple[DataFrame, DataFrame]:
    df = typed_amounts(municipal_ledger(spark, base_dir))
    out, fences = clean.outliers_iqr_drop(df, ["MONTO_PIM", "MONTO_RECAUDADO"], k)
    return out, drop_counts(df, fences)


def revenue_outliers_iqr_drop(spark: SparkSession, base_dir: str, k: float = 3.0) -> DataFrame:
    """Drop outlying modified budgets, then, among survivors, outlying collections (k IQR).

    The fence and the rows dropped by each pass are stored as `outlier_drop_log`.
    """
    out, report = drop_outliers(spark, base_dir, k)
    publish_table(report.coalesce(1), "outlier_drop_log")
    return out


def iqr_drop_report(spark: SparkSession, base_dir: str, k: float = 3.0) -> DataFrame:
    """Rows dropped by each pass of the two-pass IQR drop, with the fence used."""
    return drop_outliers(spark, base_dir, k)[1]


def revenue_outliers_zscore(spark: SparkSession, base_dir: str, threshold: float = 3.0) -> DataFrame:
    """Z-score of collections within their revenue heading; |z| > 3 is an outlier."""
    df = typed_amounts(municipal_ledger(spark, base_dir)).select(*LINEAGE, "RUBRO", "MONTO_RECAUDADO")
    return clean.outliers_zscore(df, "MONTO_RECAUDADO", ["RUBRO"], threshold).select(
        *LINEAGE, "RUBRO", "MONTO_RECAUDADO", "z", "is_outlier")


# ---- registry --------------------------------------------------------------------------------


def registry_repair_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rebuild malformed or disagreeing municipality codes from their three parts."""
    df = registry(spark, base_dir).select("idmunici", F.col("ubigeo").alias("ubigeo_raw"), "ccdd", "ccpp", "ccdi")
    df = df.withColumn("ubigeo_fixed", F.col("ubigeo_raw"))
    out = clean.repair_key(df, "ubigeo_fixed", ["ccdd", "ccpp", "ccdi"], [2, 2, 2], 6, r"\d{6}", always=True,
                           flag="repaired")
    return out.select("idmunici", "ubigeo_raw", "ccdd", "ccpp", "ccdi", "ubigeo_fixed", "repaired")


def registry_impute_mode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing place names from each column's most frequent name, then trimmed upper case."""
    names = ["departamento", "provincia", "distrito"]
    df = registry(spark, base_dir).select("idmunici", "ubigeo", *names)
    out = clean.impute_mode(df, names, flag="n_imputed")
    return out.withColumns({c: normalize_text(c) for c in names}).withColumn(
        "n_imputed", F.col("n_imputed").cast("int"))


# ---- survey ------------------------------------------------------------------------------------

SURVEY_TWINS = [("SEC_EJEC", "SEC_EJEC_1"), ("FORMULARIO_ID", "FORMULARIO_ID_1"),
                ("ESTADO_REGISTRO", "ESTADO_REGISTRO_1")]


def twin_mismatch_counts(df: DataFrame, pairs=SURVEY_TWINS) -> DataFrame:
    counts = df.agg(F.count(F.lit(1)).cast("long").alias("total"),
                    *[F.count_if(clean.twin_mismatch(m, t)).cast("long").alias(f"_m{i}")
                      for i, (m, t) in enumerate(pairs)])
    rows = F.array(*[F.struct(F.lit(m).alias("master"), F.lit(t).alias("twin"), F.col(f"_m{i}").alias("mismatches"))
                     for i, (m, t) in enumerate(pairs)])
    return counts.select("total", F.inline(rows)).select("master", "twin", "mismatches", "total")


def survey_sync_twins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count twin columns disagreeing with their masters, then store the survey with twins overwritten."""
    df = survey(spark, base_dir)
    publish_table(clean.sync_columns(df, SURVEY_TWINS), "survey_twins_synced")
    return twin_mismatch_counts(df)


def survey_repair_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    """State and class codes normalized; state outside {A, I} to 'I', class outside {A, B} to 'A'."""
    df = survey(spark, base_dir).select("RESPUESTA_ID", "ESTADO", "CLASIFICACION")
    df = df.withColumns({"_e0": F.col("ESTADO"), "_c0": F.col("CLASIFICACION")})
    df = clean.repair_domain(df, "ESTADO", ["A", "I"], "I")
    df = clean.repair_domain(df, "CLASIFICACION", ["A", "B"], "A")
    return df.select("RESPUESTA_ID", "ESTADO", "CLASIFICACION",
                     (~F.col("ESTADO").eqNullSafe(F.col("_e0"))).alias("estado_changed"),
                     (~F.col("CLASIFICACION").eqNullSafe(F.col("_c0"))).alias("clasif_changed"))


def survey_parse_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four date texts as zone-less timestamps; blanks, '0' and unreadable text are NULL."""
    df = survey(spark, base_dir)
    return df.select(
        "RESPUESTA_ID",
        parse_iso_then_day_first("USUARIO_CREACION_FECHA").alias("USUARIO_CREACION_FECHA"),
        parse_iso_then_day_first("USUARIO_FECHA_ENVIO").alias("USUARIO_FECHA_ENVIO"),
        parse_day_first("RESPUESTA_FECHA").alias("RESPUESTA_FECHA"),
        parse_day_first("FECHA_RESOL_ALCAL_ADJUNTO").alias("FECHA_RESOL_ALCAL_ADJUNTO"))


def survey_impute_question_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing numeric answers from the median answer to the same question (else 0); text to 'SIN RESPUESTA'."""
    df = survey(spark, base_dir).select("RESPUESTA_ID", "PREGUNTA_ID", "RESPUESTA_DECIMAL", "RESPUESTA_ENTERO",
                                        "RESPUESTA_TEXTO")
    df = clean.impute_group_medians(df, ["RESPUESTA_DECIMAL", "RESPUESTA_ENTERO"], ["PREGUNTA_ID"])
    df = clean.fill_constant(df, {"RESPUESTA_TEXTO": "SIN RESPUESTA"})
    return df.select("RESPUESTA_ID", "PREGUNTA_ID", "RESPUESTA_DECIMAL", "RESPUESTA_ENTERO", "RESPUESTA_TEXTO")



# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

OUTLIERS_BY_HEADING_SQL = f"""
WITH m AS (SELECT ARCHIVO_ORIGEN, LINEA, RUBRO, {S.number('MONTO_PIM')} AS MONTO_PIM,
                  {S.number('MONTO_RECAUDADO')} AS MONTO_RECAUDADO FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'),
q AS (SELECT RUBRO, quantile_cont(MONTO_PIM, [0.25, 0.75]) AS p, quantile_cont(MONTO_RECAUDADO, [0.25, 0.75]) AS r
      FROM m WHERE RUBRO IS NOT NULL GROUP BY RUBRO),
l AS (SELECT m.*, p[2] + 6 * (p[2] - p[1]) AS LIMITE_MONTO_PIM, r[2] + 6 * (r[2] - r[1]) AS LIMITE_MONTO_RECAUDADO
      FROM m LEFT JOIN q USING (RUBRO))
SELECT *, CAST(coalesce(MONTO_PIM > LIMITE_MONTO_PIM, false) AS INTEGER) AS OUTLIER_MONTO_PIM,
       CAST(coalesce(MONTO_RECAUDADO > LIMITE_MONTO_RECAUDADO, false) AS INTEGER) AS OUTLIER_MONTO_RECAUDADO FROM l
"""

DEDUP_BUSINESS_KEY_SQL = """
WITH m AS (SELECT * FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M'),
f AS (SELECT ANO_DOC, MES_DOC, SEC_EJEC, RUBRO, FUENTE_FINANCIAMIENTO, GENERICA, SUBGENERICA,
             min({'a': ARCHIVO_ORIGEN, 'l': LINEA}) AS f FROM m GROUP BY ALL)
SELECT DISTINCT m.* FROM m JOIN f
  ON m.ANO_DOC IS NOT DISTINCT FROM f.ANO_DOC AND m.MES_DOC IS NOT DISTINCT FROM f.MES_DOC
 AND m.SEC_EJEC IS NOT DISTINCT FROM f.SEC_EJEC AND m.RUBRO IS NOT DISTINCT FROM f.RUBRO
 AND m.FUENTE_FINANCIAMIENTO IS NOT DISTINCT FROM f.FUENTE_FINANCIAMIENTO
 AND m.GENERICA IS NOT DISTINCT FROM f.GENERICA AND m.SUBGENERICA IS NOT DISTINCT FROM f.SUBGENERICA
 AND m.ARCHIVO_ORIGEN = f.f.a AND m.LINEA = f.f.l
"""

# String columns of the ledger other than the amounts and the file name.
_TEXT_COLUMNS = ["NIVEL_GOBIERNO", "NIVEL_GOBIERNO_NOMBRE", "SECTOR", "PLIEGO", "SEC_EJEC", "EJECUTORA",
                 "EJECUTORA_NOMBRE", "DEPARTAMENTO_EJECUTORA", "DEPARTAMENTO_EJECUTORA_NOMBRE", "PROVINCIA_EJECUTORA",
                 "PROVINCIA_EJECUTORA_NOMBRE", "DISTRITO_EJECUTORA", "DISTRITO_EJECUTORA_NOMBRE",
                 "FUENTE_FINANCIAMIENTO", "FUENTE_FINANCIAMIENTO_NOMBRE", "RUBRO", "RUBRO_NOMBRE", "TIPO_RECURSO",
                 "GENERICA", "GENERICA_NOMBRE", "SUBGENERICA", "SUBGENERICA_NOMBRE", "SUBGENERICA_DET", "ESPECIFICA",
                 "ESPECIFICA_DET"]

TYPED_LEDGER_SQL = "SELECT * REPLACE (" + ", ".join(
    [f"CASE WHEN {S.trimmed(c)} = '' THEN NULL ELSE {c} END AS {c}" for c in _TEXT_COLUMNS]
    + [f"{S.number(a)} AS {a}" for a in AMOUNTS]) + "), CAST(" + " + ".join(
    f"(CASE WHEN {a} IS NOT NULL AND {S.trimmed(a)} <> '' AND {S.number(a)} IS NULL THEN 1 ELSE 0 END)"
    for a in AMOUNTS) + " AS INTEGER) AS bad_amounts FROM revenue_ledger"
