"""One registry municipality for every municipal executing entity, and ledger rows corrected to it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.functions import sql_text as S
from tambo.functions.columns import trim_ws, ubigeo_from_parts
from tambo.operators.joins import join_small
from tambo.plans.ledger_common import municipal_ledger, with_ubigeo
from tambo.plans.registry_audit import registry
from tambo.sources.io import materialize, publish_table

LEDGER_CODES = ("DEPARTAMENTO_EJECUTORA", "PROVINCIA_EJECUTORA", "DISTRITO_EJECUTORA")
LEDGER_NAMES = tuple(f"{c}_NOMBRE" for c in LEDGER_CODES)
REGISTRY_NAMES = ("departamento", "provincia", "distrito")


def place_names(columns: tuple[str, ...]) -> Column:
    """The names as a struct, trimmed and upper-cased; NULL unless all are present."""
    names = [F.upper(trim_ws(c)) for c in columns]
    missing = F.exists(F.array(*names), lambda n: n.isNull() | (n == ""))
    return F.when(~missing, F.struct(*[n.alias(f"n{i}") for i, n in enumerate(names)]))


def entity_places(rows: DataFrame, reg: DataFrame) -> DataFrame:
    """Each entity's municipality: that of its most frequent place code or, if the registry lacks it, of its place names.

    Names count only if the registry has them under exactly one code. Ties go to the smallest code or names. `corrected`
    counts the rows whose code is missing or another one.
    """
    entity = trim_ws("SEC_EJEC")
    places = materialize(with_ubigeo(rows).where(entity != "").groupBy(
        entity.alias("SEC_EJEC"), "UBIGEO", place_names(LEDGER_NAMES).alias("names")).agg(F.count("*").alias("n")))

    def most_frequent(column: str, name: str) -> DataFrame:
        counts = places.where(F.col(column).isNotNull()).groupBy("SEC_EJEC", column).agg(F.sum("n").alias("n"))
        return counts.groupBy("SEC_EJEC").agg(F.min(F.struct(-F.col("n"), column))[column].alias(name))

    towns = reg.select(ubigeo_from_parts("ccdd", "ccpp", "ccdi").alias("code"), place_names(REGISTRY_NAMES).alias("names"))
    codes = towns.where("code IS NOT NULL").select(F.col("code").alias("by_code")).distinct()
    named = towns.where("names IS NOT NULL").groupBy("names").agg(
        F.min("code").alias("by_name"), F.max("code").alias("last")).where("by_name = last").drop("last")
    found = (places.select("SEC_EJEC").distinct()
             .join(most_frequent("UBIGEO", "ubigeo_ledger"), "SEC_EJEC", "left")
             .join(most_frequent("names", "names"), "SEC_EJEC", "left"))
    found = join_small(found, codes, F.col("ubigeo_ledger") == F.col("by_code"))
    found = join_small(found, named, "names").select(
        "SEC_EJEC", "ubigeo_ledger", F.coalesce("by_code", "by_name").alias("place"),
        F.expr("CASE WHEN by_code IS NOT NULL THEN 'codigo' WHEN by_name IS NOT NULL THEN 'nombre' ELSE 'ninguno' END")
        .alias("metodo"))
    wrong = F.col("place").isNotNull() & ~F.col("UBIGEO").eqNullSafe(F.col("place"))
    return places.join(found, "SEC_EJEC").groupBy("SEC_EJEC", "ubigeo_ledger", F.col("place").alias("ubigeo"), "metodo").agg(
        F.sum("n").alias("rows"), F.sum(F.when(wrong, F.col("n")).otherwise(0)).alias("corrected"))


def corrected_ledger(rows: DataFrame, places: DataFrame) -> DataFrame:
    """`rows` with the three place codes of their entity's municipality where their own are missing or another's."""
    known = places.where("ubigeo IS NOT NULL").select(F.col("SEC_EJEC").alias("_entity"), F.col("ubigeo").alias("_place"))
    joined = join_small(rows, known, trim_ws("SEC_EJEC") == F.col("_entity"))
    wrong = F.col("_place").isNotNull() & ~ubigeo_from_parts().eqNullSafe(F.col("_place"))
    return joined.withColumns({c: F.when(wrong, F.substring("_place", 1 + 2 * i, 2)).otherwise(F.col(c))
                               for i, c in enumerate(LEDGER_CODES)}).select(*rows.columns)


def homologate_entity_places(spark: SparkSession, base_dir: str) -> DataFrame:
    """The municipality of every entity; also stores the municipal ledger with corrected codes as `ledger_places`."""
    rows = municipal_ledger(spark, base_dir)
    places = materialize(entity_places(rows, registry(spark, base_dir)))
    publish_table(corrected_ledger(rows, places), "ledger_places")
    return places


def _names_sql(columns: tuple[str, ...]) -> str:
    names = [f"upper({S.trimmed(c)})" for c in columns]
    return f"CASE WHEN {' AND '.join(f'{n} <> {chr(39) * 2}' for n in names)} THEN [{', '.join(names)}] END"


#: The municipality of every entity in SQL.
ENTITY_PLACES_SQL = f"""
WITH r AS (
  SELECT {S.trimmed('SEC_EJEC')} AS SEC_EJEC, {S.UBIGEO} AS u, {_names_sql(LEDGER_NAMES)} AS names
  FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M' AND {S.trimmed('SEC_EJEC')} <> ''
), c AS (
  SELECT SEC_EJEC, u FROM r WHERE u IS NOT NULL GROUP BY SEC_EJEC, u
  QUALIFY row_number() OVER (PARTITION BY SEC_EJEC ORDER BY count(*) DESC, u) = 1
), m AS (
  SELECT SEC_EJEC, names FROM r WHERE names IS NOT NULL GROUP BY SEC_EJEC, names
  QUALIFY row_number() OVER (PARTITION BY SEC_EJEC ORDER BY count(*) DESC, names) = 1
), t AS (
  SELECT {S.code('ccdd', 2)} || {S.code('ccpp', 2)} || {S.code('ccdi', 2)} AS code, {_names_sql(REGISTRY_NAMES)} AS names
  FROM muni_registry
), n AS (SELECT names, min(code) AS code FROM t WHERE names IS NOT NULL GROUP BY names HAVING count(DISTINCT code) = 1
), f AS (
  SELECT e.SEC_EJEC, c.u AS ubigeo_ledger, CASE WHEN c.u IN (SELECT code FROM t) THEN c.u ELSE n.code END AS ubigeo,
         CASE WHEN c.u IN (SELECT code FROM t) THEN 'codigo' WHEN n.code IS NOT NULL THEN 'nombre' ELSE 'ninguno' END AS metodo
  FROM (SELECT DISTINCT SEC_EJEC FROM r) e LEFT JOIN c USING (SEC_EJEC) LEFT JOIN m USING (SEC_EJEC) LEFT JOIN n USING (names)
)
SELECT SEC_EJEC, ubigeo_ledger, ubigeo, metodo, count(*) AS rows,
       count(*) FILTER (ubigeo IS NOT NULL AND u IS DISTINCT FROM ubigeo) AS corrected
FROM r JOIN f USING (SEC_EJEC) GROUP BY ALL
"""
