"""Every job with a DuckDB statement also gives the right answer on tables with no rows."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.sources.schemas import TABLES
from tests.oracle import assert_same_rows
from tests.test_queries_vs_sql import CASES


@pytest.fixture(scope="module")
def empty_dir(spark):
    folder = tempfile.mkdtemp(prefix="tessera-empty-")
    for name, schema in TABLES.items():
        spark.createDataFrame([], schema).coalesce(1).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_empty_tables(spark, empty_dir, job, sql):
    assert_same_rows(job(spark, empty_dir), sql, empty_dir)


def _jobs_without_sql():
    from tessera.generators import tables as generated
    from tessera.plans import clicks, inventory, people, staff, trip_planning, trips

    return [
        trip_planning.trip_demand_forecast, trip_planning.trip_zone_centrality, trip_planning.trip_fare_quantiles,
        trip_planning.trip_location_files, clicks.click_active_users,
        trips.trip_hourly_export, trips.trip_partition_profile, clicks.click_file_layout_report,
        inventory.inventory_side_by_side, inventory.inventory_sample_rows, inventory.sku_sales_resample,
        staff.staff_csv_inferred, staff.staff_text_split,
        generated.gen_skewed_orders, generated.gen_shop_customers, generated.gen_click_events, generated.gen_people,
        generated.gen_retail_orders, generated.gen_employees, generated.gen_sku_transactions,
        generated.gen_inventory_snapshots,
    ]


@pytest.mark.parametrize("job", _jobs_without_sql(), ids=lambda j: j.__name__)
def test_jobs_without_sql_run_on_empty_tables(spark, empty_dir, job):
    assert job(spark, empty_dir).count() == 0


def test_csv_preview_of_an_empty_table_shows_only_the_header(spark, empty_dir):
    from tessera.plans import people

    previews = [r["preview"] for r in people.people_csv_file_preview(spark, empty_dir).collect()]
    assert all(p.strip() == "id,first_name,last_name,age,city" for p in previews)


def test_age_filter_layouts_on_an_empty_table(spark, empty_dir):
    from tessera.plans import people

    assert people.people_age_filter_layouts(spark, empty_dir).count() == 0
