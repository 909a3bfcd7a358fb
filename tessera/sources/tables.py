"""Loading the raw tables from a folder that holds one ``<name>.parquet`` per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.schemas import TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of a raw table inside a table folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, declared: bool = True) -> DataFrame:
    """Read a raw table; with ``declared`` the reader uses the table's declared schema."""
    reader = spark.read
    if declared and name in TABLES:
        reader = reader.schema(TABLES[name])
    return reader.parquet(table_path(tables_dir, name))
