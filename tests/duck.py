"""DuckDB views over a folder of tables, and a comparison of a Spark result with reference SQL."""

import decimal

import duckdb

TABLES = ["revenue_ledger", "tax_survey", "muni_registry", "ledger_lines", "snapshot_files", "resource_catalog"]


def connect(base):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_equal(spark_df, con, sql):
    exp = con.execute(sql).fetchall()
    cols = [d[0] for d in con.description]
    got = [tuple(_norm(x) for x in r) for r in spark_df.collect()]
    exp = [tuple(_norm(x) for x in r) for r in exp]
    assert spark_df.columns == cols
    assert sorted(got, key=repr) == sorted(exp, key=repr)
