"""Physical plans: no Python UDFs, filters and pruning at the scan, distributed fact ids."""

import pytest

from tambo.operators import rules
from tambo.plans import repairs, revenue_audit, revenue_profile


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [revenue_audit.revenue_accuracy_findings, revenue_profile.revenue_sample_violations,
                                 repairs.revenue_mark_duplicates,
                                 revenue_profile.mart_revenue_by_department_year])
def test_no_python_in_the_plan(spark, tiny, job):
    text = plan_text(job(spark, tiny))
    assert "PythonUDF" not in text and "EvalPython" not in text and "MapInPandas" not in text


def test_scope_filter_and_pruning_reach_the_scan(spark, tiny):
    text = plan_text(revenue_audit.revenue_accuracy_findings(spark, tiny))
    assert "EqualTo(NIVEL_GOBIERNO,M)" in text
    assert "ReadSchema: struct<NIVEL_GOBIERNO:string,MONTO_PIA:string,MONTO_PIM:string,MONTO_RECAUDADO:string>" in text


def test_sequential_ids_follow_the_sort_across_partitions(spark):
    import random
    from tambo.operators.mart import sequential_ids
    keys = list(range(5000))
    random.Random(3).shuffle(keys)
    df = spark.createDataFrame([(k % 97, k) for k in keys], "a int, b int").repartition(13)
    out = sequential_ids(df, ["a", "b"], "id").orderBy("id").collect()
    assert [r.id for r in out] == list(range(1, 5001))
    assert [(r.a, r.b) for r in out] == sorted((k % 97, k) for k in keys)


def test_sample_violations_limit_each_rule_before_the_shuffle(spark, tiny):
    df = revenue_profile.revenue_sample_violations(spark, tiny)
    text = df._jdf.queryExecution().optimizedPlan().toString()
    assert "WindowGroupLimit" in text


def test_repeated_rows_are_counted_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(rules, "GROUPED_TOGETHER", 100)
    # Row 0 is hot, 1 to 99 occur twice, the rest once.
    values = [0] * 500 + 2 * list(range(1, 100)) + list(range(100, 402))
    df = spark.createDataFrame([(v, None) for v in values], "k int, empty string").coalesce(1)
    found = rules.duplicate_groups(df, ["k", "empty"], "repeated")
    assert tuple(found.first()) == ("repeated", 698, 598, 1000, 69.8)
    assert found._jdf.queryExecution().executedPlan().toString().count("REPARTITION_BY_NUM") == 2
