"""Jobs that drop or reinterpret rows store how many."""

from tambo.plans import repairs
from tambo.plans.ledger_common import AMOUNTS, BUSINESS_KEY, municipal_ledger, typed_amounts
from tambo.sources.io import read_current


def test_logs_agree_with_results(spark, odd):
    rows = municipal_ledger(spark, odd).count()
    typed = repairs.typed_ledger(spark, odd)
    log = read_current(spark, "typed_ledger_log").first()
    assert (log.rows, log.rows_with_bad_amounts) == (typed.count(), typed.where("bad_amounts > 0").count())

    kept = repairs.revenue_dedup_business_key(spark, odd)
    log = read_current(spark, "business_key_dedup_log").first()
    assert (log.rows_in, log.rows_out, log.rows_removed) == (rows, kept.count(), rows - kept.count())
    assert kept.select(*BUSINESS_KEY).distinct().count() == kept.count()

    kept = repairs.revenue_outliers_iqr_drop(spark, odd).toPandas()
    log = {r.column: r for r in read_current(spark, "outlier_drop_log").collect()}
    left = typed_amounts(municipal_ledger(spark, odd).select(*AMOUNTS)).toPandas()
    for c in ("MONTO_PIM", "MONTO_RECAUDADO"):
        low, high = left[c].quantile([0.25, 0.75])
        over = left[c] > high + 3 * (high - low)
        assert (log[c].rows_in, log[c].rows_dropped) == (len(left), over.sum())
        left = left[~over]
    assert len(kept) == len(left)
