"""Forecasting hourly counts from their own past."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import run_dir, write_and_reload

#: Share of all counts before the first day of the history, so that a few mis-dated rows do not stretch it.
EARLY_SHARE = 0.001


def _first_day(counts: DataFrame) -> dt.date | None:
    """The day on which regular counting starts."""
    days = counts.groupBy("day").agg(F.sum("count").alias("count"))
    early = F.percentile(F.unix_date("day"), F.lit(EARLY_SHARE), F.col("count"))
    return days.agg(F.date_from_unix_date(F.floor(early).cast("int"))).first()[0]


def forecast_hourly_counts(
    counts: DataFrame, key: str, start: dt.date, days: int, half_life_days: float = 56.0, trusted_weeks: float = 4.0
) -> DataFrame:
    """(key, day, hour, expected) for every ``key`` in ``counts``, ``days`` days from ``start``, all 24 hours.

    ``counts`` has ``key``, day, hour and count; only days before ``start`` are used, and hours without a row
    count as 0. A day loses half its weight every ``half_life_days``. The forecast of an hour of the week is
    its weighted mean, drawn towards what the hour's mean over all days and the weight of the weekday suggest,
    as if that had been seen for ``trusted_weeks`` more weeks: sparse hours follow the general pattern, busy
    ones their own. ``counts`` is read once and summed by hour before anything else.
    """
    spark = counts.sparkSession
    past = counts.where(F.col("day") < F.lit(start)).groupBy(key, "day", "hour").agg(F.sum("count").alias("count"))
    past = write_and_reload(past, run_dir(spark, "hourly-counts"))
    first = _first_day(past) or start
    age = F.datediff(F.lit(start), "day")
    weight = F.pow(F.lit(0.5), age / half_life_days)

    def span(begin: dt.date, n: int) -> DataFrame:
        return spark.range(n).select(F.date_add(F.lit(begin), F.col("id").cast("int")).alias("day"), F.dayofweek("day").alias("weekday"))

    weights = span(first, (start - first).days).groupBy("weekday").agg(F.sum(weight).alias("weeks"))
    cells = past.select(key).distinct().withColumn("weekday", F.explode(F.sequence(F.lit(1), F.lit(7))))
    cells = cells.withColumn("hour", F.explode(F.sequence(F.lit(0), F.lit(23)))).join(weights, "weekday", "left")
    seen = past.where(F.col("day") >= F.lit(first)).groupBy(key, F.dayofweek("day").alias("weekday"), "hour")
    seen = seen.agg(F.sum(F.col("count") * weight).alias("seen"))
    cells = cells.join(seen, [key, "weekday", "hour"], "left").na.fill(0.0, ["weeks", "seen"])

    def total(column: str, *by: str) -> Column:  # over the 168 hours of a week at most
        return F.sum(column).over(Window.partitionBy(key, *by))

    all_weeks = total("weeks", "hour")
    by_hour, by_day = F.try_divide(total("seen", "hour"), all_weeks), F.try_divide(total("seen"), all_weeks)
    day_weight = F.try_divide(total("seen", "weekday") + trusted_weeks * by_day, (F.col("weeks") + trusted_weeks) * by_day)
    usual = F.coalesce(by_hour * day_weight, F.lit(0.0))
    cells = cells.withColumn("expected", (F.col("seen") + trusted_weeks * usual) / (F.col("weeks") + trusted_weeks))
    return span(start, days).join(cells, "weekday").select(key, "day", "hour", "expected")
