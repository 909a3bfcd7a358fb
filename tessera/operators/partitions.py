"""Partition control and partition-size profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def repartition_even(df: DataFrame, n: int) -> DataFrame:
    """Full shuffle into ``n`` balanced partitions."""
    return df.repartition(n)


def repartition_by_key(df: DataFrame, n: int, *keys: str) -> DataFrame:
    """Equal keys share a partition (a heavy key makes a heavy partition)."""
    return df.repartition(n, *keys)


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """Fewer partitions without a shuffle."""
    return df.coalesce(n)


def partition_sizes(df: DataFrame) -> DataFrame:
    """Rows in each non-empty partition: ``partition_id``, ``rows``."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))
