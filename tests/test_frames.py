"""Frame operators, extra checks, file hashing, CSV consolidation and the mart query."""

import datetime as dt
import hashlib
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tambo.operators import frames, rules
from tambo.sources import io


def test_date_window_bound_is_midnight(spark):
    df = spark.createDataFrame([(dt.datetime(2022, 12, 31, 10), 2021, 2022), (dt.datetime(2022, 12, 31), 2021, 2022),
                                (None, 2021, 2022)], "t timestamp_ntz, a int, b int")
    got = [r[0] for r in df.select(rules.check_date_window("t", "a", "b")).collect()]
    assert got == [True, False, False]


def test_csv_files_stack_by_name_not_position(spark):
    # Two made-up files whose headers list the same columns in another order, one with a byte-order mark.
    d = tempfile.mkdtemp(prefix="tambo-csv-")
    with open(os.path.join(d, "one.csv"), "w") as f:
        f.write("a,b\n1,2\n")
    with open(os.path.join(d, "two.csv"), "w") as f:
        f.write("\ufeffb , a\n20,10\n")
    out = io.consolidate_csv_files(spark, [os.path.join(d, "one.csv"), os.path.join(d, "two.csv")])
    got = sorted((r.a, r.b, r.ARCHIVO_ORIGEN) for r in out.collect())
    assert got == [("1", "2", "one.csv"), ("10", "20", "two.csv")]


def test_file_checksums_match_hashlib(spark):
    d = tempfile.mkdtemp(prefix="tambo-hash-")
    data = os.urandom(5000)
    with open(os.path.join(d, "x.bin"), "wb") as f:
        f.write(data)
    r = io.file_checksums(spark, d).first()
    assert r.tamanio_bytes == 5000 and r.checksum_sha256 == hashlib.sha256(data).hexdigest()


def test_values_outside_and_top_k(spark):
    df = spark.createDataFrame([("07",), ("7",), ("99",), ("99",), (None,)], "c string")
    got = {r.value: r["count"] for r in frames.values_outside(df, F.col("c"), ["07"]).collect()}
    assert got == {"7": 1, "99": 2}
    assert [r.c for r in frames.top_k(df.where("c is not null"), [F.desc("c")], 2).collect()] == ["99", "99"]


def test_headers_and_presence(spark):
    # A made-up header with a byte-order mark, padding and the wrongly decoded year name.
    df = spark.createDataFrame([(1, 2)], "`\ufeffAÃ‘O_DOC ` int, MES_DOC int")
    out = frames.normalize_headers(df, {"AÃ‘O_DOC": "ANO_DOC"}, required=["ANO_DOC"])
    assert out.columns == ["ANO_DOC", "MES_DOC"]
    with pytest.raises(ValueError):
        frames.normalize_headers(df, {}, required=["ANO_DOC"])
    present = {r.column_name: r.present for r in frames.check_columns_present(out, ["ANO_DOC", "X"]).collect()}
    assert present == {"ANO_DOC": True, "X": False}
