"""Splitting the municipal ledger into rows that may go on and rows to look at, with the reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tambo.functions import sql_text as S
from tambo.functions.columns import to_number
from tambo.operators.rules import Rule, broken_rules
from tambo.plans.ledger_common import AMOUNTS, LINEAGE, municipal_ledger
from tambo.plans.revenue_audit import accuracy_rules, integrity_rules
from tambo.sources.io import publish_table, read_parquet, unsorted_partitions


def split_by_rules(df: DataFrame, rules: list[Rule], name: str) -> tuple[DataFrame, DataFrame]:
    """Store the clean and the quarantined rows of `df` as two tables of one new version of `name`; returns both.

    Quarantined rows have `rules`, the names of those that they break. A single pass labels and writes all rows, so both
    tables come from the same read and together hold each row once.
    """
    labelled = df.withColumn("rules", broken_rules(rules))
    with unsorted_partitions(df.sparkSession, 2):
        path = publish_table(labelled.withColumn("status", F.when(F.size("rules") > 0, "quarantined").otherwise("clean")),
                             name, partition_by=["status"])
    stored = read_parquet(df.sparkSession, path)
    clean, quarantined = (stored.where(F.col("status") == s).drop("status") for s in ("clean", "quarantined"))
    return clean.drop("rules"), quarantined


def revenue_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where the quarantined municipal rows came from, and the accuracy and integrity rules that each breaks."""
    rules = accuracy_rules([to_number(a) for a in AMOUNTS]) + integrity_rules()
    _, quarantined = split_by_rules(municipal_ledger(spark, base_dir), rules, "revenue_by_rules")
    return quarantined.select(*LINEAGE, "rules")


# ---- reference SQL (DuckDB) for tests --------------------------------------------------------

_PIA, _PIM, _REC = (S.number(a) for a in AMOUNTS)
_BROKEN = {
    "department_range": f"coalesce({S.number('DEPARTAMENTO_EJECUTORA')} NOT BETWEEN 1 AND 25, true)",
    "month_range": "coalesce(MES_DOC NOT BETWEEN 1 AND 12, true)",
    "pia_negative": f"{_PIA} < 0",
    "pim_below_pia": f"{_PIM} < {_PIA} AND {_PIA} > 0",
    "pim_negative": f"{_PIM} < 0",
    "recaudado_negative": f"{_REC} < 0",
    "recaudado_over_2x_pim": f"{_REC} > 2 * {_PIM} AND {_PIM} > 0",
    "sec_ejec_missing": f"coalesce({S.trimmed('SEC_EJEC')}, '') = ''",
    "ubigeo_length": f"coalesce(length({S.UBIGEO}) <> 6, true)",
    "year_range": "coalesce(ANO_DOC NOT BETWEEN 2012 AND 2026, true)",
}
REVENUE_QUARANTINE_SQL = "WITH q AS (SELECT ARCHIVO_ORIGEN, LINEA, list_filter([" + ", ".join(
    f"CASE WHEN {broken} THEN '{name}' END" for name, broken in _BROKEN.items()
) + "], lambda x: x IS NOT NULL) AS rules FROM revenue_ledger WHERE NIVEL_GOBIERNO = 'M') SELECT * FROM q WHERE len(rules) > 0"
