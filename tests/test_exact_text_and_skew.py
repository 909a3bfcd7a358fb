"""Text that files must keep exactly, heavy keys, absurd values and read errors. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tessera import workspace
from tessera.generators import tables as generated
from tessera.operators import aggregates, joins
from tessera.plans import inventory, people, trips
from tessera.sources.schemas import CLICK_EVENTS, PEOPLE
from tessera.streaming import clicks

ODD_PEOPLE = [
    (-3, "line\nbreak", "O'Neil", 20, ""),
    (2, 'quo"te', "", 25, None),
    (5, " a, b ", "x", None, "Ash,ford"),
    (4, "x", "y", 30, "Ashford"),
]


@pytest.fixture()
def tables(spark):
    folder = workspace.run_dir(spark, "odd-people")
    spark.createDataFrame(ODD_PEOPLE, PEOPLE).write.parquet(f"{folder}/people.parquet")
    return folder


def as_set(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_appended_batches_keep_every_person_and_text(spark, tables):
    back = people.people_append_batches(spark, tables)
    for name in ("csv", "json"):
        assert as_set(back.where(F.col("format") == name).drop("format")) == sorted(ODD_PEOPLE, key=repr)


def test_formats_agree_on_line_breaks_and_empty_text(spark, tables):
    rows = people.people_format_conversion(spark, tables, city="").collect()
    assert [(r["total_rows"], r["city_rows"]) for r in rows] == [(4, 1)] * 3
    assert [r["young_adults"] for r in people.people_young_adults(spark, tables).collect()] == [2] * 3
    assert people.people_csv_strings(spark, tables).count() == 4


def test_a_city_without_a_name_has_its_own_folder(spark, tables):
    assert as_set(people.people_city_export(spark, tables, city="")) == [ODD_PEOPLE[0]]
    assert as_set(people.people_city_export(spark, tables, city="Ashford")) == [ODD_PEOPLE[3]]


def test_salted_join_with_many_heavy_keys(spark):
    fact = spark.range(60_000).select("id", (F.col("id") % 12_000).alias("k"))
    dim = spark.range(11_000).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    hot = workspace.write_and_reload(spark.range(12_000).toDF("k"), workspace.run_dir(spark, "hot"))
    total = F.sum(F.xxhash64("id", "k", "v").cast("decimal(38,0)"))
    for how in ("inner", "left"):
        salted = joins.join_salted(fact, dim, "k", 4, how, hot)
        assert salted.agg(F.count("id"), total).first() == fact.join(dim, "k", how).agg(F.count("id"), total).first()


def test_equal_rows_of_a_heavy_key_use_every_salt(spark):
    orders = spark.range(10_000).select(F.col("id").alias("order_id"), F.lit(1).alias("customer_id"), F.lit(9.5).alias("amount"))
    more = spark.range(500).select(F.col("id").alias("order_id"), (F.col("id") + 2).cast("int").alias("customer_id"), F.lit(1.0).alias("amount"))
    assert [r["customer_id"] for r in joins.heavy_keys(orders.union(more), "customer_id").collect()] == [1]
    assert orders.select(joins.salt_column(orders, 8).alias("salt")).distinct().count() == 8


def test_latest_row_per_key_with_ties_and_nulls(spark):
    rows = [("a", 1, 5), ("a", 2, None), ("a", 2, 7), ("b", None, 1), ("b", None, 3), (None, 4, 4), (None, 3, 9)]
    df = spark.createDataFrame(rows, "k string, at int, v int")
    assert as_set(aggregates.latest_per_key(df, ["k"], ["at"])) == as_set(
        spark.createDataFrame([("a", 2, 7), ("b", None, 3), (None, 4, 4)], df.schema)
    )


def test_an_absurd_distance_drops_only_its_trip(spark):
    start = dt.datetime(2024, 5, 1, 8)
    rows = [(i, "yellow", start, start + dt.timedelta(minutes=10), 1, miles, 12.0, 1.0, 1, 7) for i, miles in enumerate((3.0, 1e19))]
    schema = "trip_id long, taxi_type string, pickup_datetime timestamp_ntz, dropoff_datetime timestamp_ntz, passenger_count int, " \
             "trip_distance double, fare_amount double, tip_amount double, payment_type int, PULocationID int"
    df = spark.createDataFrame(rows, schema)
    assert [r["trip_id"] for r in trips.enrich_trips(trips.clean_trips(df)).collect()] == [0]
    assert [(r["trip_id"], r["reason"]) for r in trips.reject_reason(df).collect()] == [(1, "speed")]


def test_rejected_and_enriched_trips_are_all_trips(spark, odd_dir):
    rejected = trips.trip_rejects(spark, odd_dir).agg(F.sum("trips")).first()[0]
    assert rejected + trips.trip_enrich(spark, odd_dir).count() == trips.unified_trips(spark, odd_dir).count()


def test_partition_sizes_before_and_after_salting(spark):
    rows = spark.range(4000).select("id", F.when(F.col("id") % 4 > 0, 1).otherwise(F.col("id") % 50).cast("int").alias("PULocationID"))
    sizes = trips.salted_partition_sizes(rows, joins.heavy_keys(rows, "PULocationID"), 5)
    stored = {name: [r["rows"] for r in sizes.where(F.col("layout") == name).collect()] for name in ("by_location", "by_location_and_salt")}
    assert sum(stored["by_location"]) == sum(stored["by_location_and_salt"]) == 4000
    assert max(stored["by_location_and_salt"]) < max(stored["by_location"])


def test_a_failed_read_of_the_store_fails_the_batch(spark, monkeypatch):
    folder = workspace.run_dir(spark, "store")
    day = dt.date(2024, 1, 5)
    values = {"event_id": 1, "user_id": 2, "event_date": day}
    batch = spark.createDataFrame([tuple(values.get(f.name) for f in CLICK_EVENTS.fields)], CLICK_EVENTS)
    clicks.store_new_events(batch, folder, 0)

    def broken(*_):
        raise AnalysisException("no access", errorClass=None)

    with monkeypatch.context() as patch:
        patch.setattr("pyspark.sql.readwriter.DataFrameReader.parquet", broken)
        with pytest.raises(Exception):
            clicks.store_new_events(batch, folder, 1)
    clicks.store_new_events(batch, folder, 1)
    assert clicks.read_store(spark, folder).count() == 1


def test_slices_stand_side_by_side(spark):
    rows = [("s1", "2024-01-01", 5, "A"), ("s2", "2024-01-02", 6, "D"), ("s3", "2024-01-03", 7, "B")]
    df = spark.createDataFrame(rows, "item_sku string, snapshot_date string, current_stock long, warehouse_id string").coalesce(1)
    out = [tuple(r)[1:] for r in inventory.side_by_side(df).collect()]
    assert out == [(*rows[0], None, None, None, None), (None, None, None, None, *rows[1])]


def test_generated_customers(spark, small_dir):
    rows = generated.gen_shop_customers(spark, small_dir, n=300).collect()
    assert sorted(r["customer_id"] for r in rows) == list(range(1, 301))
    assert all(r["name"] == f"Customer_{r['customer_id']}" for r in rows)
    assert {r["tier"] for r in rows} == set(generated.TIERS) and {r["country"] for r in rows} == set(generated.COUNTRIES)
