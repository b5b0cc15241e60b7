"""Laws the jobs must keep: conservation, reconciliation, idempotence, row counts."""

import pandas as pd
from pyspark.sql import functions as F

from tambo.functions.columns import to_number
from tambo.operators import clean
from tambo.plans import  repairs, revenue_profile
from tambo.plans.ledger_common import AMOUNTS, BUSINESS_KEY, LINEAGE, municipal_ledger


def test_dashboard_sums_equal_input_sums(spark, sf):
    out = revenue_profile.mart_revenue_by_department_year(spark, sf).agg(
        F.sum("rows"), F.sum("pia"), F.sum("pim"), F.sum("recaudado")).first()
    m = municipal_ledger(spark, sf)
    exp = m.agg(F.count(F.lit(1)), *[F.sum(F.bround(F.coalesce(to_number(a), F.lit(0.0)), 2).cast("decimal(38,2)"))
                                     for a in AMOUNTS]).first()
    assert tuple(out) == tuple(exp)


def test_business_key_dedup_is_idempotent_and_unique(spark, tiny):
    once = repairs.revenue_dedup_business_key(spark, tiny)
    assert once.count() == once.select(*BUSINESS_KEY).distinct().count()
    twice = clean.dedup_keep_first(once, BUSINESS_KEY, LINEAGE)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)


def test_mark_duplicates_surplus_law(spark, tiny):
    out = repairs.revenue_mark_duplicates(spark, tiny)
    m = municipal_ledger(spark, tiny)
    groups = m.select([c for c in m.columns if c not in LINEAGE]).distinct().count()
    assert out.where("is_surplus").count() == m.count() - groups


def test_repair_floor_law(spark, tiny):
    out = repairs.revenue_repair_floor(spark, tiny)
    assert out.where((F.col("MONTO_PIM") < F.col("MONTO_PIA")) & (F.col("MONTO_PIA") > 0)).count() == 0


def test_results_do_not_depend_on_partitioning(spark, tiny):
    a = sorted(revenue_profile.top_entities_by_collected(spark, tiny).collect(), key=repr)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = sorted(revenue_profile.top_entities_by_collected(spark, tiny).collect(), key=repr)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert a == b
