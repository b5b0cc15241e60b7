"""Shared views of the revenue ledger: municipal scope, parsed amounts, place codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.functions.columns import to_number, ubigeo_from_parts
from tambo.sources.tables import LEDGER, read_table, with_stored_order

AMOUNTS = ["MONTO_PIA", "MONTO_PIM", "MONTO_RECAUDADO"]
LINEAGE = ["ARCHIVO_ORIGEN", "LINEA"]
BUSINESS_KEY = ["ANO_DOC", "MES_DOC", "SEC_EJEC", "RUBRO", "FUENTE_FINANCIAMIENTO", "GENERICA", "SUBGENERICA"]
CRITICAL = ["NIVEL_GOBIERNO", "EJECUTORA_NOMBRE", "DEPARTAMENTO_EJECUTORA_NOMBRE", "RUBRO_NOMBRE"] + AMOUNTS
LEVEL_NAMES = {"E": "GOBIERNO NACIONAL", "R": "GOBIERNOS REGIONALES", "M": "GOBIERNOS LOCALES"}
FIRST_YEAR, LAST_YEAR = 2012, 2026


def ledger(spark: SparkSession, base_dir: str, stored_order: bool = False) -> DataFrame:
    """The revenue ledger; with `stored_order`, `_file` and `_pos` (the row's place in storage) are kept."""
    df = read_table(spark, base_dir, LEDGER)
    return with_stored_order(df) if stored_order else df


def municipal(df: DataFrame) -> DataFrame:
    """Rows of the population of interest: level exactly 'M' (case and spaces matter)."""
    return df.where(F.col("NIVEL_GOBIERNO") == "M")


def municipal_ledger(spark: SparkSession, base_dir: str, stored_order: bool = False) -> DataFrame:
    return municipal(ledger(spark, base_dir, stored_order))


def typed_amounts(df: DataFrame) -> DataFrame:
    """Replace the three amount texts by doubles (NULL where the text is not a number)."""
    return df.withColumns({a: to_number(a) for a in AMOUNTS})


def with_ubigeo(df: DataFrame, name: str = "UBIGEO", missing: str | None = None) -> DataFrame:
    return df.withColumn(name, ubigeo_from_parts(missing=missing))
