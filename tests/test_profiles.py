"""Column profiles against exact counts."""

from __future__ import annotations

import duckdb

from tessera.operators.profiles import column_profile
from tessera.plans.feeds import RAW_TABLES, SENSITIVE, feed_profile


def test_profile_of_odd_values(spark):
    rows = [("", -0.0, None, "1"), ("é", 0.0, None, "2"), ("Z", 10.0, None, "3"), (None, 9.0, None, "3")]  # made up for this test
    table = spark.createDataFrame(rows, "`a.b` string, x double, nothing int, cvv string")
    out = {r[0]: tuple(r)[1:] for r in column_profile(table, SENSITIVE).collect()}
    assert out["a.b"] == (4, 1, 3.0, "", "é") and out["nothing"] == (4, 4, 0.0, None, None)
    assert out["x"][:3] == (4, 0, 3.0) and float(out["x"][4]) == 10 and out["cvv"] == (4, 0, 3.0, "****", "****")
    assert {r["row_count"] for r in column_profile(table.limit(0)).collect()} == {0}


def test_profile_of_every_table(spark, mid_dir):
    got = {(r["table_name"], r["column_name"]): r for r in feed_profile(spark, mid_dir).collect()}
    seen = set()
    for name in RAW_TABLES:
        path = f"{mid_dir}/{name}.parquet"
        for column, *_ in duckdb.sql(f"DESCRIBE SELECT * FROM '{path}'").fetchall():
            counts = f'SELECT count(*), count("{column}"), count(DISTINCT "{column}") FROM \'{path}\''
            rows, known, different = duckdb.sql(counts).fetchall()[0]
            found = got[name, column]
            assert (found["row_count"], found["missing"]) == (rows, rows - known)
            assert abs(found["distinct_values"] - different) <= 0.05 * different, (name, column)
            seen.add((name, column))
    assert seen == got.keys()
