"""Scalar helpers on hand-built rows, NULLs and edge values included."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.functions import dates, labels, numbers, text
from tessera.operators.caching import kept, reuse


def test_length_counts_characters(spark):
    rows = spark.range(1).select(
        text.char_length(F.lit("héllo")).alias("n"),
    ).collect()
    assert rows[0]["n"] == 5


def test_date_helpers(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 3, 10, 1, 30), dt.datetime(2024, 3, 10, 3, 30), "2024-02-29"),
         (dt.datetime(2024, 1, 7, 23, 0), None, "2023-02-29")],
        "a timestamp_ntz, b timestamp_ntz, s string",
    )
    rows = df.select(
        dates.duration_minutes("a", "b").alias("mins"),
        dates.weekday_number("a").alias("dow"),
        dates.weekday_name("a").alias("day"),
        dates.month_text("a").alias("month"),
        dates.parse_iso_date("s").alias("d"),
    ).collect()
    first, second = rows
    assert (first["mins"], first["dow"], first["day"], first["month"]) == (120.0, 1, "Sunday", "2024-03")
    assert first["d"] == dt.date(2024, 2, 29) and second["d"] is None and second["mins"] is None


def test_number_and_label_helpers(spark):
    df = spark.createDataFrame([(5.0, 0.0, 2.7, 2), (1.0, 4.0, -2.7, None)], "part double, whole double, x double, i int")
    rows = df.select(
        numbers.safe_divide("part", "whole").alias("ratio"),
        numbers.round_half_up(F.col("x") * 1e18, 2).alias("huge"),
        numbers.round_half_up("x", 0).alias("rounded"),
        labels.code_label("i").alias("label"),
        labels.threshold_flag("x", 1.0).alias("flag"),
    ).collect()
    assert (rows[0]["ratio"], rows[0]["huge"], rows[0]["rounded"], rows[0]["label"]) == (None, None, 3.0, "Cash")
    assert (rows[1]["ratio"], rows[1]["rounded"], rows[1]["label"], rows[1]["flag"]) == (0.25, -3.0, "Other", False)


def test_kept_copy_serves_several_actions_and_is_released(spark):
    df = spark.range(100).withColumn("even", F.col("id") % 2 == 0)
    total, evens = reuse(df, [lambda d: d.count(), lambda d: d.filter("even").count()])
    assert (total, evens) == (100, 50)
    with kept(df) as copy:
        assert copy.is_cached
    assert not df.is_cached
