"""Statistics of cleaning steps come from their own columns, not from stored copies of the whole table."""

import pytest

from tambo.functions.columns import normalize_code, to_number
from tambo.operators import clean


def test_first_row_of_a_key_with_nulls_and_ties(spark):
    df = spark.createDataFrame([(None, "a", 2, "x"), (None, "a", 1, "z"), (None, "a", 1, "y"), ("a", None, 3, "w"), ("a", None, 3, "w")],
                               "k string, l string, o int, v string")
    assert sorted(map(tuple, clean.dedup_keep_first(df, ["k", "l"], ["o"]).collect()), key=str) == [
        ("a", None, 3, "w"), (None, "a", 1, "y")]


def test_negative_zero_in_a_key_is_zero(spark):
    df = spark.createDataFrame([(-0.0, 1), (0.0, 2), (-0.0, 3)], "k double, o int")
    assert [(str(r.k), r.o) for r in clean.dedup_keep_first(df, ["k"], ["o"]).collect()] == [("0.0", 1)]


def test_numbers_and_codes_with_and_without_white_space(spark):
    texts = ["1.5", " 1.5\u00a0", "1.5\n", "x", "", None, "7.0", " 7.0 ", ".0", "123"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(to_number("t"), normalize_code("t", 2)).collect()
    assert [r[0] for r in rows] == [1.5, 1.5, 1.5, None, None, None, 7.0, 7.0, None, 123.0]
    assert [r[1] for r in rows] == ["1.5", "1.5", "1.5", "0x", "00", None, "07", "07", "00", "123"]
