"""Purchase funnel, month repair and duration estimates on made-up rows with known answers."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from tessera.plans import clicks, trip_planning, trips

DAY = dt.date(2024, 2, 26)


def test_funnel_counts_steps_in_order_within_the_week(spark):
    def at(user, kind, day):
        return user, kind, None if day is None else DAY + dt.timedelta(days=day)

    rows = [at(1, "view", 0), at(1, "click", 0), at(1, "purchase", 0), at(1, "view", 0)]  # all on one day, one repeated
    rows += [at(2, "view", 0), at(2, "purchase", 2), at(2, "click", 3)]  # purchase before the click
    rows += [at(3, "view", 0), at(3, "click", 7), at(3, "purchase", 8), at(3, "view", 1)]  # too late for the first view only
    rows += [at(4, "view", 0), at(4, "click", 8), at(5, "View", 0), at(6, "click", 0), at(None, "view", 0), at(7, "view", None)]
    events = spark.createDataFrame(rows, "user_id long, event_type string, event_date date")
    out = sorted(map(tuple, clicks.purchase_funnel(events).collect()))
    assert out == [(DAY, 4, 3, 1), (DAY + dt.timedelta(days=1), 1, 1, 1)]
    assert clicks.purchase_funnel(events.limit(0)).count() == 0


def test_month_repair_removes_repeats_of_one_month_only(spark, odd_dir):
    before = trips.enriched_trips(spark, odd_dir).withColumn("pickup_month", F.date_format("pickup_datetime", "yyyy-MM"))
    rows = Counter(map(tuple, before.collect()))
    month = max(rows, key=lambda row: (rows[row], row[-1]))[-1]  # one that holds a repeated trip, if any does
    out = trip_planning.trip_month_repair(spark, odd_dir, month)
    assert out.columns == before.columns
    assert Counter(map(tuple, out.collect())) == Counter({row: 1 if row[-1] == month else n for row, n in rows.items()})
    files = set(out.inputFiles())
    path = out.inputFiles()[0].split("/pickup_month=")[0]
    trip_planning.repair_month(spark, path, month, out.schema)
    trip_planning.repair_month(spark, path, "1999-01", out.schema)
    again = spark.read.schema(out.schema).parquet(path)
    assert {f for f in files if f"={month}/" not in f} == {f for f in again.inputFiles() if f"={month}/" not in f}
    assert again.count() == sum(1 if row[-1] == month else n for row, n in rows.items())


def test_durations_follow_a_power_of_the_distance(spark):
    past = spark.createDataFrame([(float(x), 6.0 * x**0.5) for x in (1, 2, 4, 9)], "trip_distance double, duration_min double")
    planned = spark.createDataFrame([(1, 4.0), (2, 0.001), (3, 900.0)], "trip_id int, trip_distance double")
    out = {r["trip_id"]: r["estimated_min"] for r in trip_planning.estimate_durations(past, planned).collect()}
    assert out == {1: 12.0, 2: 1.0, 3: 120.0}
    alone = trip_planning.estimate_durations(past.limit(0), planned).collect()
    assert alone[0]["estimated_min"] == 20.0  # 4 miles at 12 miles an hour


def test_duration_estimates_beat_the_mean(spark, small_dir, mid_dir):
    for folder, most in ((small_dir, 0.7), (mid_dir, 0.55)):
        known = trips.enriched_trips(spark, folder)
        mean = known.where("pickup_datetime < '2024-12-01'").agg(F.avg("duration_min")).first()[0]
        out = trip_planning.trip_duration_estimate(spark, folder)
        actual = known.where("pickup_datetime >= '2024-12-01'").groupBy("taxi_type", "trip_id").agg(F.first("duration_min").alias("took"))
        both = out.join(actual, ["taxi_type", "trip_id"])
        errors = both.agg(F.sum((F.col("took") - F.col("estimated_min")) ** 2), F.sum((F.col("took") - mean) ** 2), F.count("estimated_min")).first()
        assert errors[0] <= most * errors[1] and errors[2] == out.count() == actual.count()
