"""Running aggregates over ordered data, without gathering a whole group into one task.

A window such as ``sum(x) OVER (PARTITION BY k ORDER BY t)`` makes Spark place every row of a key
in one task. When one key holds a large share of the data, that task holds it all. The scan here
splits the work in two levels instead:

1. The rows are range-partitioned on ``(keys, order)``, so a heavy key is spread over several
   consecutive partitions while each partition still holds a contiguous slice of the order.
2. Per partition and key, a one-row summary is taken (sum, count, last non-NULL value). A window
   over the summaries carries the totals of all earlier partitions forward; it sees at most one
   row per partition for a key, so it stays small.
3. The carried value is prepended to each partition's slice and the running aggregate is computed
   locally, with a window over ``(partition, key)``.

The range-partitioned rows, with their range number, are written once as Parquet under the shared
folder (``spark.checkpoint.dir``), so every step sees the same ranges, also after a lost executor.

All order columns sort ascending with NULLs first. Rows that tie on every order column may run in
any order among themselves (ROWS frame), and are themselves spread over partitions when they are
many. ``running_scan`` needs no collect and no driver loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.workspace import run_dir, write_and_reload

SUM = "sum"
COUNT = "count"
LAST = "last"
_KINDS = (SUM, COUNT, LAST)


def running_scan(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, tuple[str, Column]],
    partitions: int | None = None,
) -> DataFrame:
    """Add running aggregates, from the first row of each key group up to the current row.

    ``measures`` maps an output column to ``(kind, expression)``:

    * ``"sum"``   - running sum of the non-NULL values; NULL until the first one.
    * ``"count"`` - running count of non-NULL values (use ``F.lit(1)`` to count rows).
    * ``"last"``  - the last non-NULL value so far (any type, structs included).

    Groups are compared with NULL-safe equality: a NULL key is a group of its own. ``partitions``
    fixes the number of ranges; by default it follows ``spark.sql.shuffle.partitions`` and adaptive
    execution merges small neighbouring ranges.
    """
    keys = list(keys)
    order = list(order)
    for name, (kind, _) in measures.items():
        if kind not in _KINDS:
            raise ValueError(f"{name}: unknown running aggregate {kind!r}")

    # A last, row-distinct order column: rows that tie on every order column (copies of a repeated
    # row included) may then fall on both sides of a range boundary, so no group of ties can pile
    # into one partition. Its values are frozen by the write below.
    base = df.select(
        "*",
        *[expr.alias(f"_m_{name}") for name, (_, expr) in measures.items()],
        F.monotonically_increasing_id().alias("_tb"),
    )
    order = order + ["_tb"]
    # The range boundaries come from sampling, so two plans over the same rows could draw different
    # boundaries. The range-partitioned rows are therefore written once, with each row's range
    # number as a column, as Parquet under the shared folder; summaries and data rows both read that
    # table (only the columns each needs) and agree on every row's range. The write also cuts the
    # lineage, so a lost executor never re-samples.
    # Without an explicit count, adaptive execution merges neighbouring ranges up to its advisory
    # partition size; merged neighbours are still contiguous and in order.
    range_cols = [F.col(c).asc_nulls_first() for c in keys + order]
    ranged = base.repartitionByRange(partitions, *range_cols) if partitions else base.repartitionByRange(*range_cols)
    ranged_rows = ranged.withColumn("_pid", F.spark_partition_id())
    ranged = write_and_reload(ranged_rows, run_dir(df.sparkSession, "ordered_scan"))

    # One summary row per (partition, key): the partition's own total / last value.
    order_struct = F.struct(*[F.col(c) for c in order]) if order else F.lit(0)
    summary_aggs = []
    for name, (kind, _) in measures.items():
        m = F.col(f"_m_{name}")
        if kind == SUM:
            summary_aggs.append(F.sum(m).alias(f"_s_{name}"))
        elif kind == COUNT:
            summary_aggs.append(F.count(m).alias(f"_s_{name}"))
        else:
            summary_aggs.append(F.max_by(m, F.when(m.isNotNull(), order_struct)).alias(f"_s_{name}"))
    summaries = ranged.groupBy("_pid", *keys).agg(*summary_aggs)

    # What all earlier partitions contribute to each (partition, key): at most one row per partition.
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carried = []
    for name, (kind, _) in measures.items():
        s = F.col(f"_s_{name}")
        agg = F.last(s, ignorenulls=True) if kind == LAST else F.sum(s)
        carried.append(agg.over(earlier).alias(f"_m_{name}"))
    carry_rows = summaries.select("_pid", *keys, *carried).withColumn("_carry", F.lit(1))

    data_rows = ranged.withColumn("_carry", F.lit(0))
    for name, (kind, _) in measures.items():
        if kind == COUNT:
            m = F.col(f"_m_{name}")
            data_rows = data_rows.withColumn(f"_m_{name}", F.when(m.isNotNull(), 1).otherwise(0).cast("long"))
    combined = data_rows.unionByName(carry_rows, allowMissingColumns=True)

    local = (
        Window.partitionBy("_pid", *keys)
        .orderBy(F.col("_carry").desc(), *[F.col(c).asc_nulls_first() for c in order])
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    outputs = []
    for name, (kind, _) in measures.items():
        m = F.col(f"_m_{name}")
        if kind == LAST:
            outputs.append(F.last(m, ignorenulls=True).over(local).alias(name))
        elif kind == COUNT:
            outputs.append(F.coalesce(F.sum(m).over(local), F.lit(0)).cast("long").alias(name))
        else:
            outputs.append(F.sum(m).over(local).alias(name))
    result = combined.select(*df.columns, "_carry", *outputs).filter(F.col("_carry") == 0)
    return result.drop("_carry")


def serial_ids(
    df: DataFrame, order: Sequence[str], name: str = "serial_id", partitions: int | None = None
) -> DataFrame:
    """Consecutive ids ``1..N`` following ``order`` (ascending, NULLs first), with no global window.

    Rows that tie on every order column take consecutive ids in any order among themselves.
    """
    return running_scan(df, [], order, {name: (COUNT, F.lit(1))}, partitions)


def asof_join(
    left: DataFrame,
    right: DataFrame,
    by: str,
    left_time: str,
    right_time: str,
    right_columns: Sequence[str],
    left_tiebreak: Sequence[str] = (),
    right_tiebreak: Sequence[str] = (),
    partitions: int | None = None,
) -> DataFrame:
    """Backward as-of join: each left row gets the latest right row of the same ``by`` key whose
    ``right_time`` is at or before its ``left_time``.

    Every left row is kept (repeats too); left rows with no such right row, or a NULL key, get NULL
    right columns. When several right rows share the latest time, the one that sorts last by
    ``right_tiebreak`` (ascending, NULLs first) is taken. ``left_tiebreak`` columns spread left rows
    that share a key and time over partitions.
    """
    payload = F.struct(*[F.col(c) for c in right_columns])
    rhs = right.filter(F.col(by).isNotNull() & F.col(right_time).isNotNull()).select(
        F.col(by),
        F.col(right_time).alias("_t"),
        F.lit(0).alias("_side"),
        *[F.col(c).alias(f"_rt{i}") for i, c in enumerate(right_tiebreak)],
        payload.alias("_snap"),
    )
    lhs = left.select(
        "*",
        F.col(left_time).alias("_t"),
        F.lit(1).alias("_side"),
        F.lit(None).cast(rhs.schema["_snap"].dataType).alias("_snap"),
    )
    both = lhs.unionByName(rhs, allowMissingColumns=True)
    order = ["_t", "_side", *[f"_rt{i}" for i in range(len(right_tiebreak))], *left_tiebreak]
    scanned = running_scan(both, [by], order, {"_match": (LAST, F.col("_snap"))}, partitions)
    out = scanned.filter(F.col("_side") == 1)
    return out.select(
        *left.columns, *[F.col(f"_match.{c}").alias(c) for c in right_columns]
    )
