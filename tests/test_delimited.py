"""Delimited text: what is written comes back unchanged, with declared types and missing-value marks."""

import pytest
from pyspark.sql import functions as F

from tambo.plans import survey_audit
from tambo.plans.ledger_common import municipal_ledger
from tambo.plans.quarantine import split_by_rules
from tambo.operators.rules import Rule
from tambo.sources import io

# Made-up texts that a careless reader or writer would change.
HOSTILE = ['a,b', 'say "x"', '"', '""', '"quoted"', "back\\slash", "\\", '\\"', '"\\', "two\nlines", "two\r\nlines", "a\rb", "\n", "  outer  ",
           "\ttab\t", "é Ñ 日本", "NO", " NA ", "#x", ",", ',"', "'", "a;b", " ", "null ", "0", "-"]


def test_hostile_texts_survive(spark, tmp_path):
    rows = [(i, t, t) for i, t in enumerate(HOSTILE + ["", None, " ", "NA", "null"])]
    table = spark.createDataFrame(rows, "id int, text string, other string").repartition(3)
    path = io.write_delimited(table, f"file://{tmp_path}/out")
    got = io.read_delimited(spark, path, types={"text": "string", "id": "int"}, missing=io.MISSING_MARKS)
    assert got.columns == ["text", "id"]
    assert {r.id: r.text for r in got.collect()} == {
        i: None if t in ("", None, "NA", "null") else t for i, t, _ in rows}


def test_types_and_headers(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.csv").write_text("n;x\n1;2.5\n 7 ;oops\n;1e3\n9999999999;NaN\n", encoding="utf-8-sig")
    got = io.read_delimited(spark, f"file://{tmp_path}/in", sep=";", types={"x": "double", "n": "int"}, missing=["", "NaN"])
    assert sorted(map(tuple, got.collect()), key=repr) == sorted([(2.5, 1), (None, 7), (1000.0, None), (None, None)], key=repr)
    (tmp_path / "in" / "b.csv").write_text("x;n\n1;2\n")
    with pytest.raises(Exception, match="(?i)header"):
        io.read_delimited(spark, f"file://{tmp_path}/in", sep=";").collect()


def test_survey_export_keeps_every_row(spark, odd, tmp_path):
    table = survey_audit.survey(spark, odd)
    got = survey_audit.read_survey_export(spark, io.write_delimited(table, f"file://{tmp_path}/survey"))
    assert dict(got.dtypes) == survey_audit.WORKING_COLUMNS
    marks = [*io.MISSING_MARKS, " "]
    want = table.withColumn("RESPUESTA_TEXTO", F.when(~F.col("RESPUESTA_TEXTO").isin(marks), F.col("RESPUESTA_TEXTO"))).select(
        *survey_audit.WORKING_COLUMNS)
    want = want.withColumns({c: F.nanvl(c, F.lit(None)) for c in ("RESPUESTA_DECIMAL", "RESPUESTA_ENTERO")})
    assert got.exceptAll(want).count() == want.exceptAll(got).count() == 0 and got.count() == table.count()


def test_quarantine_splits_all_rows(spark, odd):
    ledger = municipal_ledger(spark, odd)
    rules = [Rule("b_month", "integridad", F.col("MES_DOC").isNull()), Rule("a_year", "integridad", F.expr("coalesce(ANO_DOC > 2020, false)"))]
    clean, quarantined = split_by_rules(ledger, rules, "split_test")
    both = clean.select(*ledger.columns).unionByName(quarantined.select(*ledger.columns))
    assert both.exceptAll(ledger).count() == ledger.exceptAll(both).count() == 0
    assert {tuple(r[0]) for r in quarantined.select("rules").distinct().collect()} <= {
        ("a_year",), ("b_month",), ("a_year", "b_month")}
    assert clean.where("MES_DOC IS NULL OR ANO_DOC > 2020").count() == 0
