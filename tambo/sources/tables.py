"""Loading the landed tables of the workload.

Every job takes the folder that holds the tables and reads `<folder>/<name>.parquet`,
so the same code runs on a laptop sample or a cluster-wide store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEDGER = "revenue_ledger"
SURVEY = "tax_survey"
REGISTRY = "muni_registry"
LEDGER_LINES = "ledger_lines"
LANDING_LOG = "snapshot_files"
CATALOG = "resource_catalog"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def with_stored_order(df: DataFrame) -> DataFrame:
    """Add `_file` and `_pos`: the row's file and position in it, a stable stored order.

    Parquet exposes both through the hidden `_metadata` column, so "first in stored
    order" needs neither a sort of the whole table nor a driver-side counter.
    """
    return df.withColumns({"_file": F.col("_metadata.file_path"), "_pos": F.col("_metadata.row_index")})
