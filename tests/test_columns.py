"""Hand-computed cases for the column functions and small operators."""

import datetime as dt
import re

from pyspark.sql import functions as F

from tambo.functions import columns as C
from tambo.operators import clean
from tambo.operators.profile import histogram, mode_per_group, table_summary
from tambo.operators.rules import duplicate_groups
from tambo.sources.io import unsorted_partitions


def one_col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"x {dtype}")


def test_normalize_code_pads_and_never_truncates(spark):
    df = one_col(spark, ["10101", "10101.0", " 150101 ", "1234567", None, "\t7\t"])
    got = [r[0] for r in df.select(C.normalize_code("x", 6)).collect()]
    assert got == ["010101", "010101", "150101", "1234567", None, "000007"]


def test_compose_key_with_missing_fill(spark):
    df = spark.createDataFrame([("1", None, "3")], "a string, b string, c string")
    assert df.select(C.compose_key(["a", "b", "c"], [2, 2, 2], missing="00")).first()[0] == "010003"
    assert df.select(C.compose_key(["a", "b", "c"], [2, 2, 2])).first()[0] is None


def test_to_number_is_lenient(spark):
    # Dirty amount texts made up for the test.
    df = one_col(spark, [" 239475.93 ", "S/D", "1.234,50", "nan", "", "-5", "1e3", "12 500", None])
    got = [r[0] for r in df.select(C.to_number("x")).collect()]
    assert got == [239475.93, None, None, None, None, -5.0, 1000.0, None, None]


def test_execution_rate_rounds_half_even_with_default(spark):
    df = spark.createDataFrame([(50.0, 200.0), (1.0, 3.0), (5.0, 0.0), (1.0, 800.0)], "n double, d double")
    got = [r[0] for r in df.select(C.execution_rate("n", "d", 2, 0.0)).collect()]
    assert got == [25.0, 33.33, 0.0, 0.12]


def test_day_first_dates(spark):
    df = one_col(spark, ["1/2/2022", "31/02/2022", "05/11/2021 13:04:05", "0", " ", "2022-01-01", None])
    got = [r[0] for r in df.select(C.parse_day_first("x")).collect()]
    assert got == [dt.datetime(2022, 2, 1), None, dt.datetime(2021, 11, 5, 13, 4, 5), None, None, None, None]


def test_creation_time_iso_then_day_first(spark):
    df = one_col(spark, ["2022-03-04 05:06:07", "4/3/2022", "2022-02-30 00:00:00", "garbage"])
    got = [r[0] for r in df.select(C.parse_iso_then_day_first("x")).collect()]
    assert got == [dt.datetime(2022, 3, 4, 5, 6, 7), dt.datetime(2022, 3, 4), None, None]


def test_calendar_labels(spark):
    df = spark.createDataFrame([(8,)], "m int")
    r = df.select(C.month_name("m"), F.substring(C.month_name("m"), 1, 3), C.period_label("m", "T", 3),
                  C.period_label("m", "S", 6), C.period_label("m", "B", 2)).first()
    assert tuple(r) == ("Agosto", "Ago", "T3", "S2", "B4")


def test_impute_group_median(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", None), ("b", None), (None, None)], "g string, v double")
    got = sorted((r.g or "", r.v) for r in clean.impute_group_median(df, "v", ["g"]).collect())
    assert got == [("", 0.0), ("a", 1.0), ("a", 2.0), ("a", 3.0), ("b", 0.0)]


def test_repair_negatives_strategies(spark):
    df = spark.createDataFrame([("g", -1.0), ("g", 2.0), ("g", 4.0)], "g string, v double")
    assert sorted(r.v for r in clean.repair_negatives(df, "v", ["g"]).collect()) == [2.0, 3.0, 4.0]
    assert sorted(r.v for r in clean.repair_negatives(df, "v", [], strategy="zero").collect()) == [0.0, 2.0, 4.0]


def test_impute_mode_ties_to_smallest(spark):
    df = one_col(spark, ["b", "a", "b", "a", None])
    assert [r.x for r in clean.impute_mode(df, ["x"]).collect()].count("a") == 3


def test_mark_duplicates_members_and_surplus(spark):
    df = spark.createDataFrame([("x", 1), ("x", 2), ("x", 3), ("y", 4), (None, 5), (None, 6)], "k string, o int")
    out = clean.mark_duplicates(df, ["k"], ["o"]).collect()
    assert sum(r.is_member for r in out) == 5
    assert sum(r.is_surplus for r in out) == 3
    assert {r.o for r in out if not r.is_surplus} == {1, 4, 5}


def test_dedup_keep_first_is_idempotent(spark):
    df = spark.createDataFrame([("x", 2, "b"), ("x", 1, "a"), ("y", 3, "c")], "k string, o int, v string")
    once = clean.dedup_keep_first(df, ["k"], ["o"])
    assert sorted(tuple(r) for r in once.collect()) == [("x", 1, "a"), ("y", 3, "c")]
    assert sorted(once.collect()) == sorted(clean.dedup_keep_first(once, ["k"], ["o"]).collect())


def test_iqr_flags_upper_fence_only(spark):
    df = one_col(spark, [1.0, 2.0, 3.0, 4.0, 100.0], "double")
    flags = [r[0] for r in clean.outliers_iqr_flag(df, ["x"], 3.0).select("OUTLIER_x").collect()]
    assert flags == [0, 0, 0, 0, 1]
    zero_range = one_col(spark, [0.0, 0.0, 0.0, 0.0, 1.0], "double")
    flags = [r[0] for r in clean.outliers_iqr_flag(zero_range, ["x"], 3.0).select("OUTLIER_x").collect()]
    assert flags == [0, 0, 0, 0, 1]


def test_histogram_last_bin_holds_the_maximum(spark):
    df = one_col(spark, [0.0, 4.99, 5.0, 150.0, 150.5, -1.0, None], "double")
    rows = {r.bin: r["count"] for r in histogram(df, "x", 30, 0.0, 150.0).collect()}
    assert len(rows) == 30 and rows[1] == 2 and rows[2] == 1 and rows[30] == 1 and sum(rows.values()) == 4


def test_mode_per_group_ignores_nulls(spark):
    df = spark.createDataFrame([(1, " A"), (1, "A"), (1, "A"), (1, None), (1, None), (1, None), (2, None)],
                               "g int, s string")
    got = {r.g: r.m for r in mode_per_group(df, ["g"], "s", "m").collect()}
    assert got == {1: "A"}


def test_fingerprint_tells_nulls_by_column(spark):
    rows = [("a", None, 0.0), (None, "a", 0.0), ("a", None, -0.0), ("a", "", 0.0), ("a", None, float("nan"))]
    df = spark.createDataFrame(rows, "x string, y string, z double")
    found = [r[0] for r in df.select(C.fingerprint(["x", "y", "z"])).collect()]
    assert found[0] == found[2]
    assert len(set(found)) == 4


def test_grouped_checks_shuffle_no_wide_keys(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", None, 2), (None, "a", 3)], "x string, y string, o int")
    counted = duplicate_groups(df, ["x", "y"], "r")
    assert tuple(counted.first())[:4] == ("r", 2, 1, 3)
    marked = clean.mark_duplicates(df, ["x", "y"], ["o"]).select("o", "group_size", "is_member", "is_surplus")
    assert sorted(map(tuple, marked.collect())) == [(1, 2, True, False), (2, 2, True, True), (3, 1, False, False)]
    for out in (counted, marked):
        plan = out._jdf.queryExecution().optimizedPlan().toString()
        assert not re.search(r"Aggregate \[x#", plan) and "struct(x" not in plan


def test_table_summary_copies_no_rows(spark):
    df = spark.createDataFrame([("b", 2), ("a", None), ("b", 10)], "x string, y int")
    out = table_summary(df)
    assert [tuple(r) for r in out.collect()] == [("x", "string", 3, 3, 2, "a", "b"), ("y", "int", 3, 2, 2, "2", "10")]
    assert "Expand" not in out._jdf.queryExecution().optimizedPlan().toString()


def test_partitions_are_written_without_a_sort(spark):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with unsorted_partitions(spark, 2):
        assert spark.conf.get(setting) == "2"
    assert spark.conf.get(setting) == before
