"""Grouped aggregates, heavy-key profiles and top-k selections."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import round_half_up


def having_total_above(df: DataFrame, keys: Sequence[str], col: str, threshold: float, name: str = "total") -> DataFrame:
    """Groups whose sum of ``col`` is strictly above ``threshold``."""
    return df.groupBy(*keys).agg(F.sum(col).alias(name)).filter(F.col(name) > threshold)


def merge_partials(parts: Sequence[DataFrame], keys: Sequence[str], sums: Sequence[str]) -> DataFrame:
    """Add up already-aggregated pieces per key (sums of sums stay exact sums)."""
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return stacked.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def key_share_profile(df: DataFrame, key: str, k: int = 10, places: int = 2) -> DataFrame:
    """The ``k`` heaviest keys, their row counts and percentage of all rows.

    Counts are aggregated map-side; only the ``k`` heaviest keys reach one task, and the total is the
    sum of the per-key counts (a scalar subquery over the same aggregate). Ties at the cut go to the
    smaller key, NULL last.
    """
    counts = df.groupBy(key).count()
    top = counts.orderBy(F.col("count").desc(), F.col(key).asc_nulls_last()).limit(k)
    total = counts.select(F.sum("count")).scalar()
    return top.select(key, "count", round_half_up(F.col("count") * 100.0 / total, places).alias("pct"))


def sorted_rows(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global sort in ``order``.

    A row-distinct last sort key lets the range partitioning split even a large group of rows that
    are equal on every sort key (which then come out in any order among themselves).
    """
    return df.withColumn("_tb", F.monotonically_increasing_id()).orderBy(*order, F.col("_tb")).drop("_tb")


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """First ``k`` rows in ``order``: each task keeps its own ``k`` best, then one merge."""
    return df.orderBy(*order).limit(k)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int = 3, name: str = "rank"
) -> DataFrame:
    """Rows ranked ``k`` or better within each group (competition rank, so ties can exceed ``k``).

    Spark plans the rank filter as a partial group limit before the shuffle, so each task sends
    only its own top rows per group: a heavy group never travels whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.rank().over(w)).filter(F.col(name) <= k)


def dense_grid(
    df: DataFrame, row_key: str, col_key: str, measures: dict[str, Column], fill: dict[str, object]
) -> DataFrame:
    """Aggregate over the full grid of ``row_key`` x ``col_key`` values seen in ``df``.

    Observed cells carry the measures; unobserved cells get the ``fill`` values (NULL otherwise).
    A NULL key is a row or column of its own, as in grouping.
    The input is aggregated once; the observed cells are written under the shared folder and give
    both key lists (every value seen in the input appears in some observed cell).
    """
    from tessera.workspace import run_dir, write_and_reload

    observed = write_and_reload(
        df.groupBy(row_key, col_key).agg(*[e.alias(n) for n, e in measures.items()]),
        run_dir(df.sparkSession, "observed_cells"),
    )
    rows = observed.select(row_key).distinct()
    cols = observed.select(col_key).distinct()
    grid = rows.crossJoin(cols).alias("g")
    cells = observed.alias("o")
    same_cell = F.col(f"g.{row_key}").eqNullSafe(F.col(f"o.{row_key}")) & F.col(f"g.{col_key}").eqNullSafe(
        F.col(f"o.{col_key}")
    )
    out = grid.join(cells, same_cell, "left").select(
        F.col(f"g.{row_key}").alias(row_key),
        F.col(f"g.{col_key}").alias(col_key),
        *[F.coalesce(F.col(f"o.{n}"), F.lit(fill[n])).alias(n) if n in fill else F.col(f"o.{n}").alias(n) for n in measures],
    )
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row for each value of ``keys``: the one with the greatest ``order`` columns, compared in turn.

    NULL is the smallest value, and NULL keys form a group. The columns come as keys, order, then the rest,
    which decides ties, so the result is the same whatever the row order. It is an aggregate that combines
    before the shuffle, so a key with many rows sends one row from each task.
    """
    rest = [c for c in df.columns if c not in keys and c not in order]
    latest = df.groupBy(*keys).agg(F.max(F.struct(*order, *rest)).alias("_latest"))
    return latest.select(*keys, "_latest.*")
