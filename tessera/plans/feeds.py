"""Checks over all raw tables before a load."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.profiles import column_profile
from tessera.sources.tables import read_table

RAW_TABLES = (
    "shop_orders", "shop_customers", "yellow_trips", "green_trips", "taxi_zones", "click_events", "retail_orders", "employees",
    "departments", "people", "sku_transactions", "inventory_snapshots", "students", "courses", "enrollments",
)
SENSITIVE = ("card_number", "cvv")


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every column of every raw table: rows, missing values, different values, smallest and largest value."""
    profiles = [
        column_profile(read_table(spark, tables_dir, name), SENSITIVE).select(F.lit(name).alias("table_name"), "*")
        for name in RAW_TABLES
    ]
    return reduce(DataFrame.unionByName, profiles)
