"""Storage layouts: partitioned folders, globally sorted files, compacted and bucketed tables."""

from __future__ import annotations

import heapq
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType


def write_partitioned(df: DataFrame, path: str, cols: Sequence[str], mode: str = "overwrite", fmt: str = "parquet") -> None:
    """One sub-folder per value of ``cols``.

    Rows are rebalanced on the partition columns first: each value's rows meet in few tasks (few
    files per folder), and adaptive execution splits a heavy value over several tasks instead of
    leaving it to one.
    """
    df.hint("rebalance", *cols).write.mode(mode).partitionBy(*cols).format(fmt).save(path)


def replace_partitions(df: DataFrame, path: str, cols: Sequence[str]) -> None:
    """Replace the sub-folders of the values of ``cols`` in ``df``; all others keep their files.

    ``df`` must not read from ``path``: store what was computed from it elsewhere first.
    """
    writer = df.hint("rebalance", *cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*cols).parquet(path)


def write_sorted(
    df: DataFrame, path: str, col: str, tiebreak: Sequence[str] = (), mode: str = "overwrite", files: int | None = None
) -> None:
    """Write files in ascending ``col`` order (NULLs first) across files.

    Range partitioning gives each file its own slice of ``col``, so readers skip files and row groups
    whose min/max cannot match a filter. ``tiebreak`` columns let one heavy value span several files,
    which then overlap only at that edge value. ``files`` fixes the number of ranges.
    """
    order = [F.col(col).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tiebreak]]
    # Without ``files``, adaptive execution may merge small neighbouring ranges (they stay contiguous).
    ranged = df.repartitionByRange(files, *order) if files else df.repartitionByRange(*order)
    ranged.sortWithinPartitions(*order).write.mode(mode).parquet(path)


def write_compacted(df: DataFrame, path: str, n: int = 8, mode: str = "overwrite") -> None:
    """Write at most ``n`` files.

    A shuffle into ``n`` partitions (rather than ``coalesce``) keeps every stage before the write
    fully parallel; only the final write runs as ``n`` tasks.
    """
    df.repartition(n).write.mode(mode).parquet(path)


def write_bucketed_table(
    df: DataFrame, path: str, key: str, buckets: int = 8, name: str | None = None
) -> str:
    """Store ``df`` as a table bucketed and sorted by ``key`` at ``path``; returns the table name.

    Two tables bucketed the same way on the join key join without shuffling either side.
    """
    name = name or f"bucketed_{uuid.uuid4().hex[:12]}"
    (
        df.write.mode("overwrite")
        .bucketBy(buckets, key)
        .sortBy(key)
        .option("path", path)
        .format("parquet")
        .saveAsTable(name)
    )
    return name


def read_partition(spark: SparkSession, path: str, col: str, value, schema=None) -> DataFrame:
    """Read one partition value of a partitioned folder; only its sub-folder is listed and scanned."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    df = reader.parquet(path)
    cond = F.col(col).isNull() if value is None else F.col(col) == F.lit(value)
    return df.filter(cond)


def _text_folder(value: Column) -> Column:
    return F.concat(F.lit("="), value)


def write_by_text(df: DataFrame, path: str, col: str, mode: str = "overwrite") -> None:
    """One sub-folder per text value of ``col``, where empty text and NULL have a folder each.

    Spark stores an empty partition value as NULL, so the folders are named by the text with ``=`` before
    it, and the files keep the column itself.
    """
    write_partitioned(df.withColumn(f"{col}_folder", _text_folder(F.col(col))), path, [f"{col}_folder"], mode)


def read_by_text(spark: SparkSession, path: str, col: str, value: str | None, schema: StructType) -> DataFrame:
    """Rows of one text value stored by ``write_by_text``; only its sub-folder is scanned."""
    stored = StructType([*schema.fields, StructField(f"{col}_folder", StringType())])
    folder = F.col(f"{col}_folder")
    wanted = folder.isNull() if value is None else folder == F.lit(f"={value}")
    return spark.read.schema(stored).parquet(path).filter(wanted).select(*schema.fieldNames())


def file_layout(spark: SparkSession, path: str, partition_col: str | None = None, schema=None) -> DataFrame:
    """One row per data file: ``file_path``, the partition value, ``rows`` and ``bytes``.

    Counted by a distributed aggregate over the files' own metadata columns. ``schema`` (the stored
    columns, partition column included) lets an empty folder read as no files.
    """
    df = spark.read.parquet(path) if schema is None else spark.read.schema(schema).parquet(path)
    cols = [F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("bytes")]
    if partition_col:
        cols.append(F.col(partition_col).cast("string").alias(partition_col))
    keys = ["file_path", "bytes"] + ([partition_col] if partition_col else [])
    counted = df.select(*cols).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
    return counted.select("file_path", *([partition_col] if partition_col else []), "rows", "bytes")


def write_partitioned_compacted(
    df: DataFrame, path: str, cols: Sequence[str], files_per_value: int = 8, mode: str = "overwrite"
) -> None:
    """One sub-folder per value of ``cols``, each holding at most ``files_per_value`` files.

    Rows are shuffled on the partition columns plus a salt in ``0..files_per_value-1`` hashed from
    the row itself, so each value's rows meet in at most ``files_per_value`` tasks (one file per task
    and value) while different values, and the salts of a heavy value, still run in parallel.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(files_per_value))
    spread = df.withColumn("_salt", salt).repartition(*[F.col(c) for c in cols], F.col("_salt")).drop("_salt")
    spread.write.mode(mode).partitionBy(*cols).parquet(path)


def write_keys_together(df: DataFrame, path: str, key: str, files: int, mode: str = "overwrite", packed: int = 1000) -> None:
    """Write at most ``files`` data files, with all rows of a ``key`` value in one of them.

    The ``packed`` largest keys are placed one by one, largest first, in the file with the fewest rows so
    far; all smaller keys are dealt by hash, which evens out by their number. Only the sizes of the largest
    keys reach the driver.
    """
    sizes = df.groupBy(F.col(key).alias("_key")).agg(F.count(F.lit(1)).alias("_rows"))
    largest = sizes.where("_key is not null").orderBy(F.desc("_rows"), "_key").limit(packed).collect()
    filled, places = [(0, i) for i in range(files)], []
    for row in largest:
        rows, file = heapq.heappop(filled)
        places.append((row["_key"], file))
        heapq.heappush(filled, (rows + row["_rows"], file))
    places = df.sparkSession.createDataFrame(places, StructType([StructField("_key", df.schema[key].dataType), StructField("_file", IntegerType())]))
    dealt = F.coalesce("_file", F.pmod(F.xxhash64(key), F.lit(files)).cast("int"))
    placed = df.join(F.broadcast(places), F.col(key) == F.col("_key"), "left").withColumn("_file", dealt)
    placed.repartitionById(files, F.col("_file")).select(*df.columns).write.mode(mode).parquet(path)
