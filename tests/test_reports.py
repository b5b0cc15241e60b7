"""Report operators on hand-built findings."""

import pytest
from pyspark.sql import functions as F
from tambo.operators.rules import Rule, evaluate_rules


@pytest.fixture
def four_rows(spark):
    return spark.createDataFrame([(1, -1.0), (2, 5.0), (3, 6.0), (4, 7.0)], "id int, v double")


def test_empty_input_reports_zero(spark, four_rows):
    empty = four_rows.where("false")
    found = evaluate_rules(empty, [Rule("negative", "exactitud", F.col("v") < 0)]).first()
    assert (found.affected, found.total, found.percentage) == (0, 0, 0.0)
