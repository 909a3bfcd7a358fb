"""Planning reports against plain Python versions and known answers on made-up rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tessera.operators.forecasts import forecast_hourly_counts
from tessera.operators.intervals import under_way_by_minute
from tessera.operators.networks import centrality
from tessera.plans import trip_planning, trips
from tessera.sources.layout import write_keys_together
from tessera.workspace import run_dir

START = dt.date(2024, 3, 4)


def forecast(spark, rows, days=7):
    table = spark.createDataFrame(rows, "place string, day date, hour int, count int")
    out = forecast_hourly_counts(table, "place", START, days).collect()
    return {(r["place"], r["day"], r["hour"]): r["expected"] for r in out}


def test_forecast_equals_a_plain_version(spark):
    draw = np.random.default_rng(8)
    first = START - dt.timedelta(days=45)
    rows = [(p, first + dt.timedelta(days=d), int(h), int(draw.poisson(size))) for p, size in (("a", 6), ("b", 0.4)) for d in range(45) for h in (0, 7, 8, 23)]
    rows = [r for r in rows if r[3] or r[1] == first]
    weight = {d: 0.5 ** ((START - d).days / 56) for d in (first + dt.timedelta(days=i) for i in range(45))}
    weeks = Counter()
    for d, w in weight.items():
        weeks[d.weekday()] += w
    got = forecast(spark, rows)
    assert len(got) == 2 * 7 * 24
    for (place, day, hour), value in got.items():
        mine = [(d.weekday(), h, n * weight[d]) for p, d, h, n in rows if p == place]
        total, every = sum(weight.values()), sum(x[2] for x in mine)
        by_hour = sum(x for _, h, x in mine if h == hour) / total
        on_day = (sum(x for w, _, x in mine if w == day.weekday()) + 4 * every / total) / ((weeks[day.weekday()] + 4) * every / total)
        seen = sum(x for w, h, x in mine if (w, h) == (day.weekday(), hour))
        assert abs(value - (seen + 4 * by_hour * on_day) / (weeks[day.weekday()] + 4)) < 1e-9


def test_forecast_uses_earlier_days_only_and_follows_the_week(spark):
    past = [("x", START - dt.timedelta(days=i), 9, 80 if i % 7 else 10) for i in range(1, 71)]
    got = forecast(spark, past)
    later = [("x", START + dt.timedelta(days=3), 9, 5000), ("new", START, 9, 7)]
    assert got == forecast(spark, past + later)
    monday, tuesday = got["x", START, 9], got["x", START + dt.timedelta(days=1), 9]
    assert monday < 35 and 70 < tuesday < 90 and got["x", START, 10] == 0
    assert forecast(spark, later) == {}


def test_trip_forecast_beats_last_week(spark, mid_dir):
    rows = {tuple(r)[:3]: r["predicted_trips"] for r in trip_planning.trip_demand_forecast(spark, mid_dir).collect()}
    zoned = trips.zoned_trips(spark, mid_dir).where("pickup_borough is not null")
    actual = Counter((r[0], r[1], r[2]) for r in zoned.select("pickup_borough", F.to_date("pickup_datetime"), "pickup_hour").collect())
    start, error, repeated = dt.date(2024, 12, 1), 0.0, 0.0
    for (borough, day, hour), expected in rows.items():
        week_before = day - dt.timedelta(days=7 * ((day - start).days // 7 + 1))
        error += (expected - actual[borough, day, hour]) ** 2
        repeated += (actual[borough, week_before, hour] - actual[borough, day, hour]) ** 2
    assert min(rows.values()) >= 0 and len(rows) == len({b for b, d, _ in actual if d < start}) * 28 * 24
    assert error < 0.6 * repeated


def test_trips_under_way_equal_a_count_by_minute(spark):
    draw, day = np.random.default_rng(3), dt.datetime(2024, 2, 28, 22)
    rows = [("busy", day + dt.timedelta(seconds=int(s)), day + dt.timedelta(seconds=int(s + n))) for s, n in zip(draw.integers(0, 9000, 700), draw.integers(0, 7000, 700))]
    rows += [
        (None, day, day + dt.timedelta(minutes=2)), ("half", day + dt.timedelta(seconds=30), day + dt.timedelta(seconds=150)),
        ("none", day, None), ("none", None, day), ("none", day, day - dt.timedelta(hours=1)), ("none", day + dt.timedelta(seconds=1), day + dt.timedelta(seconds=59)),
        ("long", day, day + dt.timedelta(days=3)), ("late", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1, 0, 0, 0, 1)), ("old", dt.datetime(1969, 12, 31, 23, 59), dt.datetime(1970, 1, 1, 0, 1)),
    ]
    expected = Counter()
    for place, start, end in rows:
        if start is None or end is None:
            continue
        minute = start.replace(second=0, microsecond=0)
        while minute < end:
            if minute >= start:
                expected[place, minute] += 1
            minute += dt.timedelta(minutes=1)
    table = spark.createDataFrame(rows, "place string, begun timestamp_ntz, ended timestamp_ntz")
    out = under_way_by_minute(table, ["place"], "begun", "ended").collect()
    assert len(out) == len(expected) and {(r[0], r[1]): r[2] for r in out} == expected


def test_centrality_solves_its_equations(spark):
    draw, links = np.random.default_rng(6), []
    for source in range(12):  # 12 to 15 lead nowhere
        targets = draw.choice(16, 4, replace=False)
        links += [(source, int(t), float(s)) for t, s in zip(targets, draw.dirichlet(np.ones(4)))]
    links += [(20, 20, 1.0), (21, 20, 1.0)]
    names = sorted({x for s, t, _ in links for x in (s, t)})
    n, at = len(names), {x: i for i, x in enumerate(names)}
    moves = np.zeros((n, n))
    for s, t, share in links:
        moves[at[t], at[s]] = share
    moves[:, moves.sum(axis=0) == 0] = 1 / n
    exact = np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))
    got = {r[0]: r[1] for r in centrality(spark.createDataFrame(links, "source int, target int, share double")).collect()}
    assert got.keys() == at.keys() and abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[x] / exact[i] - 1) < 1e-4 for x, i in at.items())
    assert centrality(spark.createDataFrame([], "source int, target int, share double")).count() == 0


def test_fare_quantiles_are_paid_fares_of_the_right_rank(spark):
    draw = np.random.default_rng(9)
    fares = {1: np.round(draw.lognormal(2.5, 0.8, 40_000), 2), 2: np.array([5.0]), 3: np.repeat([3.0, 4.0, 90.0], [50, 49, 1])}
    rows = [(place, float(fare)) for place, paid in fares.items() for fare in paid]
    table = spark.createDataFrame(rows, "PULocationID int, fare_amount double").repartition(7)
    out = {r["PULocationID"]: r for r in trip_planning.fare_quantiles(table).collect()}
    for place, paid in fares.items():
        assert out[place]["trips"] == len(paid)
        for q, fare in ((0.5, out[place]["median_fare"]), (0.95, out[place]["p95_fare"])):
            assert fare in paid and np.mean(paid < fare) <= q + 0.01 and np.mean(paid <= fare) >= q - 0.01


def test_each_key_lies_in_one_file_and_files_fill_evenly(spark):
    sizes = {0: 3000, 1: 1000, 2: 900, **{i: 20 for i in range(3, 153)}}
    rows = spark.createDataFrame([(k, i) for k, n in sizes.items() for i in range(n)] + [(None, 1), (None, 2)], "key int, _rows int")
    for packed in (1000, 3):
        path = run_dir(spark, "keys-together")
        write_keys_together(rows, path, "key", 4, packed=packed)
        stored = spark.read.parquet(path)
        assert stored.columns == rows.columns and stored.count() == rows.count()
        found = stored.groupBy("key").agg(F.count_distinct("_metadata.file_name").alias("files")).collect()
        assert len(found) == len(sizes) + 1 and all(r["files"] == 1 for r in found)
        filled = [r["count"] for r in stored.groupBy("_metadata.file_name").count().collect()]
        assert len(filled) <= 4 and (packed == 3 or sorted(filled)[0] > 1600)


def test_location_report_matches_the_stored_trips(spark, small_dir):
    rows = trip_planning.trip_location_files(spark, small_dir, n=5).collect()
    assert sum(r["trips"] for r in rows) == trips.enriched_trips(spark, small_dir).count()
    by_file = Counter()
    for r in rows:
        by_file[r["file_path"]] += r["trips"]
    assert len(by_file) <= 5 and all(r["file_rows"] == by_file[r["file_path"]] for r in rows)
    assert len({r["PULocationID"] for r in rows}) == len(rows)
