"""Trip cleaning and enrichment rules on hand-built trips, including empty feeds and a session
time zone with a daylight-saving change."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.plans import people, trips
from tessera.sources.schemas import GREEN_TRIPS, TAXI_ZONES, YELLOW_TRIPS


def _ts(text):
    return None if text is None else dt.datetime.fromisoformat(text)


def _yellow(spark, rows):
    full = [
        (i, 1, _ts(p), _ts(d), pc, dist, loc, 1, pay, fare, tip, None)
        for i, (p, d, pc, dist, loc, pay, fare, tip) in enumerate(rows)
    ]
    return spark.createDataFrame(full, YELLOW_TRIPS)


def test_clean_and_enrich_rules(spark):
    rows = [
        ("2024-03-05 08:00:00", "2024-03-05 08:30:00", 1, 10.0, 1, 1, 20.0, 5.0),   # 20 mph, 25 % tip
        ("2024-03-05 08:00:00", "2024-03-05 08:00:00", 1, 1.0, 1, 2, 10.0, 0.0),    # zero duration: no speed
        ("2024-03-05 08:00:00", "2024-03-05 07:50:00", 1, 1.0, 1, 2, 10.0, 0.0),    # negative duration
        ("2024-03-05 08:00:00", None, 1, 1.0, 1, 2, 10.0, 0.0),                     # no dropoff
        ("2024-03-05 08:00:00", "2024-03-05 08:30:00", 0, 10.0, 1, 1, 20.0, 5.0),   # no passengers
        ("2024-03-05 08:00:00", "2024-03-05 08:30:00", 7, 10.0, 1, 1, 20.0, 5.0),   # too many passengers
        ("2024-03-05 08:00:00", "2024-03-05 08:30:00", 2, 0.0, 1, 1, 20.0, 5.0),    # zero distance
        ("2024-03-05 08:00:00", "2024-03-05 08:30:00", 2, 10.0, 1, 1, 0.0, 0.0),    # zero fare
        (None, "2024-03-05 08:30:00", 2, 10.0, 1, 1, 20.0, 5.0),                    # no pickup
        ("2024-03-10 23:59:00", "2024-03-11 00:59:00", 6, 5.0, 2, None, 13.0, 1.0),  # Sunday, NULL payment
        ("2024-03-05 08:00:00", "2024-03-05 08:00:59", 1, 0.5, 1, 3, 10.0, 0.0),    # 59 s: under a minute
    ]
    yellow = _yellow(spark, rows)
    green = spark.createDataFrame([], GREEN_TRIPS)
    unified = trips.harmonize_feeds(yellow, green)
    clean = trips.clean_trips(unified)
    assert sorted(r["trip_id"] for r in clean.collect()) == [0, 1, 2, 3, 9, 10]
    enriched = {r["trip_id"]: r for r in trips.enrich_trips(clean).collect()}
    assert sorted(enriched) == [0, 9]
    first, sunday = enriched[0], enriched[9]
    assert (first["duration_min"], first["speed_mph"], first["tip_pct"]) == (30.0, 20.0, 25.0)
    assert (first["pickup_hour"], first["payment_label"], first["taxi_type"]) == (8, "Credit card", "yellow")
    assert (sunday["pickup_dow"], sunday["payment_label"], sunday["tip_pct"]) == (1, "Other", 7.7)


def test_durations_are_wall_clock_in_any_session_time_zone(spark):
    saved = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        rows = [("2024-03-10 01:30:00", "2024-03-10 03:30:00", 1, 20.0, 1, 1, 30.0, 3.0)]
        enriched = trips.enrich_trips(trips.clean_trips(trips.harmonize_feeds(_yellow(spark, rows), spark.createDataFrame([], GREEN_TRIPS))))
        assert [r["duration_min"] for r in enriched.collect()] == [120.0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", saved)


def test_reports_on_empty_feeds(spark):
    empty = trips.harmonize_feeds(spark.createDataFrame([], YELLOW_TRIPS), spark.createDataFrame([], GREEN_TRIPS))
    zones = spark.createDataFrame([(1, "Queens", "Astoria", None)], TAXI_ZONES)
    zoned = trips.attach_pickup_zones(trips.enrich_trips(trips.clean_trips(empty)), zones)
    assert trips.borough_report(zoned).count() == 0
    assert trips.daily_running_fare(trips.enrich_trips(trips.clean_trips(empty))).count() == 0
    assert [r["PULocationID"] for r in trips.zones_without_high_tips(trips.enrich_trips(empty), zones).collect()] == [1]


def test_unknown_zone_keeps_the_trip(spark):
    rows = [("2024-03-05 08:00:00", "2024-03-05 08:30:00", 1, 10.0, 264, 1, 20.0, 5.0)]
    enriched = trips.enrich_trips(trips.clean_trips(trips.harmonize_feeds(_yellow(spark, rows), spark.createDataFrame([], GREEN_TRIPS))))
    zones = spark.createDataFrame([(1, "Queens", "Astoria", None)], TAXI_ZONES)
    zoned = trips.attach_pickup_zones(enriched, zones).collect()
    assert len(zoned) == 1 and zoned[0]["pickup_borough"] is None
    assert trips.borough_report(trips.attach_pickup_zones(enriched, zones)).count() == 0


def test_filter_and_project_by_sql_text(spark):
    folks = spark.createDataFrame([(1, "Alice", "A", 25, "X"), (2, "Bob", "B", 30, "X"), (3, "Charlie", "C", 35, None)],
                                  "id long, first_name string, last_name string, age long, city string")
    got = sorted(r["first_name"] for r in people.older_than_by_sql(folks, 28).collect())
    assert got == ["Bob", "Charlie"]
    assert people.age_doubled(folks, 26).select(F.sum("age_doubled")).first()[0] == 130
