"""Physical-plan checks: join strategies, pushed filters, pruned scans, partition pruning,
partial group limits, and no Python in the reporting pipelines."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from tessera import workspace
from tessera.plans import clicks, people, retail, shop, staff, trips
from tessera.sources import layout
from tests.plans import plan_text

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def test_borough_report_prunes_pushes_and_broadcasts(spark, small_dir):
    plan = plan_text(trips.trip_borough_report(spark, small_dir))
    assert "BroadcastHashJoin" in plan
    assert "PushedFilters: [IsNotNull(trip_distance), IsNotNull(fare_amount)" in plan or "GreaterThan(trip_distance,0.0)" in plan
    assert "VendorID" not in plan and "total_amount" not in plan and "DOLocationID" not in plan
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize(
    "job,node",
    [
        (shop.shop_order_customer_join, "BroadcastHashJoin"),
        (shop.shop_order_customer_join_sort_merge, "SortMergeJoin"),
        (shop.shop_order_customer_join_shuffle_hash, "ShuffledHashJoin"),
    ],
)
def test_join_strategy_nodes(spark, small_dir, job, node):
    df = job(spark, small_dir)
    df.count()
    assert node in plan_text(df)


def test_broadcast_join_does_not_shuffle_orders(spark, small_dir):
    plan = plan_text(shop.shop_order_customer_join(spark, small_dir))
    assert "Exchange hashpartitioning" not in plan


def test_point_lookup_reaches_the_scan(spark, small_dir):
    plan = plan_text(staff.staff_lookup_by_id(spark, small_dir, 7))
    assert "EqualTo(employee_id,7)" in plan


def test_month_read_prunes_partitions(spark, small_dir):
    plan = plan_text(clicks.click_month_export(spark, small_dir, "2024-03"))
    assert "PartitionFilters: [isnotnull(month" in plan and "(month#" in plan and "= 2024-03)" in plan


@pytest.mark.parametrize(
    "job", [trips.trip_top_fares_by_hour, staff.staff_top_salaries_per_department, trips.trip_top_zones_per_borough]
)
def test_rankings_are_cut_before_the_shuffle(spark, small_dir, job):
    assert "WindowGroupLimit" in plan_text(job(spark, small_dir))


def test_pipelines_stay_on_the_jvm(spark, small_dir):
    for job in (
        trips.trip_enrich, trips.trip_zone_lookup, shop.shop_revenue_by_tier, shop.shop_status_normalize,
        retail.retail_order_features, retail.retail_customer_summary, staff.staff_running_salary,
        people.people_city_age_stats,
    ):
        plan = plan_text(job(spark, small_dir))
        assert not any(node in plan for node in PYTHON_NODES), job.__name__


def test_revenue_by_tier_aggregates_before_the_join(spark, small_dir):
    plan = plan_text(shop.shop_revenue_by_tier(spark, small_dir), "simple")
    join_at = plan.index("Join")
    assert "HashAggregate(keys=[customer_id" in plan[join_at:]


def test_sorted_export_files_cover_disjoint_age_ranges(spark, small_dir):
    out = people.people_sorted_age_export(spark, small_dir)
    assert "GreaterThan(age,22)" in plan_text(out)
    stored = spark.read.parquet(out.inputFiles()[0].rsplit("/", 1)[0])
    ranges = (
        stored.groupBy(F.col("_metadata.file_path").alias("f"))
        .agg(F.min("age").alias("lo"), F.max("age").alias("hi"))
        .orderBy(F.col("lo").asc_nulls_first(), F.col("hi").asc_nulls_first())
        .collect()
    )
    for before, after in zip(ranges, ranges[1:]):
        if before["hi"] is not None and after["lo"] is not None:
            assert before["hi"] <= after["lo"]


def test_compacted_export_writes_at_most_n_files(spark, small_dir):
    out_dir = workspace.run_dir(spark, "compact-test")
    layout.write_compacted(spark.read.parquet(os.path.join(small_dir, "click_events.parquet")), out_dir, 3)
    assert 1 <= len(glob.glob(os.path.join(out_dir.removeprefix("file:"), "*.parquet"))) <= 3


def test_file_layout_report_adds_up(spark, small_dir):
    report = clicks.click_file_layout_report(spark, small_dir)
    total = spark.read.parquet(os.path.join(small_dir, "click_events.parquet")).count()
    assert report.agg(F.sum("rows")).first()[0] == total
    assert report.filter(F.col("bytes") <= 0).count() == 0


def test_hourly_export_counts_every_trip(spark, small_dir):
    counts = trips.trip_hourly_export(spark, small_dir)
    enriched = trips.enriched_trips(spark, small_dir).count()
    assert counts.agg(F.sum("trip_count")).first()[0] == enriched
    assert counts.filter(F.col("file_count") < 1).count() == 0


def test_partition_profile_shows_the_payment_type_skew(spark, small_dir):
    profile = trips.trip_partition_profile(spark, small_dir, 8)
    per_layout = {r["layout"]: (r["n"], r["mx"], r["total"]) for r in profile.groupBy("layout").agg(
        F.count(F.lit(1)).alias("n"), F.max("rows").alias("mx"), F.sum("rows").alias("total")).collect()}
    totals = {v[2] for v in per_layout.values()}
    assert len(totals) == 1
    assert per_layout["by_payment_type"][1] > per_layout["even"][1]


def test_adaptive_join_splits_the_hot_customer_when_the_session_allows(spark, mid_dir):
    keys = {
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    saved = {k: spark.conf.get(k, None) for k in keys}
    try:
        for k, v in keys.items():
            spark.conf.set(k, v)
        # Skewed partitions are split at map-output boundaries, so the orders come from several map tasks.
        orders = spark.read.parquet(os.path.join(mid_dir, "shop_orders.parquet")).repartition(8)
        customers = spark.read.parquet(os.path.join(mid_dir, "shop_customers.parquet"))
        df = shop.revenue_by_tier_adaptive(orders, customers)
        df.collect()
        assert "skew=true" in plan_text(df)
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def test_orders_expression_reaches_the_scan(spark, small_dir):
    plan = plan_text(shop.shop_orders_by_expression(spark, small_dir))
    assert "EqualTo(status,completed)" in plan and "GreaterThanOrEqual(amount,500.0)" in plan


def test_running_totals_never_window_over_a_whole_key(spark, small_dir):
    plan = plan_text(trips.trip_daily_running_fare(spark, small_dir))
    windows = [line for line in plan.splitlines() if line.startswith("Arguments: [sum(") and "windowspecdefinition" in line]
    assert windows and all("_pid" in line.split("windowspecdefinition(", 1)[1] for line in windows)


def test_month_compaction_bounds_files_and_keeps_rows(spark, mid_dir):
    report = {r["month"]: (r["rows"], r["files"]) for r in clicks.click_month_compaction(spark, mid_dir, 2).collect()}
    events = spark.read.parquet(os.path.join(mid_dir, "click_events.parquet"))
    expected = {r["m"]: r["n"] for r in events.groupBy(F.date_format("event_date", "yyyy-MM").alias("m")).agg(F.count(F.lit(1)).alias("n")).collect()}
    assert {m: rows for m, (rows, _) in report.items()} == expected
    assert all(1 <= files <= 2 for _, files in report.values())


@pytest.mark.parametrize("older_than", [22, 70])
def test_sorted_layout_narrows_the_ages_of_each_file(spark, mid_dir, older_than):
    report = people.people_age_filter_layouts(spark, mid_dir, older_than, 8).collect()
    stored = spark.read.parquet(os.path.join(mid_dir, "people.parquet"))
    files = {name: [r for r in report if r["layout"] == name] for name in ("unsorted", "sorted")}
    holding = {}
    for name, rows in files.items():
        assert len(rows) == 8 and sum(r["rows"] for r in rows) == stored.count()
        assert sum(r["older_rows"] for r in rows) == stored.filter(F.col("age") > older_than).count()
        assert all((r["older_rows"] > 0) == (r["max_age"] > older_than) for r in rows)
        holding[name] = sum(r["max_age"] > older_than for r in rows)
    assert holding["sorted"] <= holding["unsorted"]
    if older_than == 70:  # a selective filter: most age-sorted files cannot hold a match
        assert holding["sorted"] <= 3 < holding["unsorted"]
