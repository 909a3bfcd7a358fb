"""The command-line runner finds a job by name and stores its result."""

from __future__ import annotations

import pytest

from tessera import workspace
from tessera.__main__ import find_job, main
from tessera.plans import trips


def test_runs_a_job_and_stores_the_result(spark, small_dir):
    out = workspace.run_dir(spark, "cli-test")
    main(["trip_borough_report", "--tables", small_dir, "--out", out])
    stored = spark.read.parquet(out)
    assert stored.count() == trips.trip_borough_report(spark, small_dir).count() > 0


def test_unknown_names_are_refused():
    assert find_job("trip_borough_report") is trips.trip_borough_report
    with pytest.raises(SystemExit):
        find_job("harmonize_feeds")
    with pytest.raises(SystemExit):
        find_job("trip_no_such_report")


def test_lists_every_job(capsys):
    main(["--list"])
    listed = capsys.readouterr().out.splitlines()
    names = {line.split()[0] for line in listed}
    assert {"trip_borough_report", "shop_bucketed_join", "gen_people", "click_month_compaction"} <= names
    assert len(names) >= 100


def test_table_builders_are_not_jobs():
    with pytest.raises(SystemExit):
        find_job("click_events")
    with pytest.raises(SystemExit):
        find_job("shop_customers")


def test_writes_csv_with_a_header(spark, small_dir):
    out = workspace.run_dir(spark, "cli-csv-test")
    main(["people_largest_cities", "--tables", small_dir, "--out", out, "--format", "csv"])
    stored = spark.read.option("header", True).csv(out)
    assert stored.columns == ["city", "count"] and stored.count() == 5
