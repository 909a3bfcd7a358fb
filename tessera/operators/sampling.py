"""Reproducible sampling of an exact number of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _row_hash(df: DataFrame, seed: int):
    return F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])


def sample_exact(df: DataFrame, n: int, seed: int = 42) -> DataFrame:
    """``min(n, rows)`` rows without replacement, each row with the same chance.

    Every row gets a score hashed from the seed and its own values; the ``n`` lowest scores win.
    Each task keeps only its own ``n`` best before one merge. The same seed and input give the
    same rows, whatever the partitioning.
    """
    scored = df.withColumn("_score", _row_hash(df, seed))
    return scored.orderBy("_score", *df.columns).limit(n).drop("_score")


def sample_with_replacement(df: DataFrame, n: int, seed: int = 42, name: str = "draw", ranges: int = 4096) -> DataFrame:
    """Exactly ``n`` draws (``draw`` = 1..n) with replacement, each row equally likely per draw.

    Rows fall into ``ranges`` ranges by hash, and the rows of each range are counted. Each draw hashes the
    seed and its number to a row number, which the counts turn into a range and a place in it; only the
    rows of drawn ranges are numbered and joined. Repeated rows count as separate rows. An empty input
    gives no rows.
    """
    rows = df.withColumn("_order", _row_hash(df, seed)).withColumn("_range", F.pmod("_order", F.lit(ranges)))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, 0)  # one row for each range
    counts = rows.groupBy("_range").agg(F.count(F.lit(1)).alias("_rows")).withColumn("_end", F.sum("_rows").over(before))
    total = df.select(F.count(F.lit(1))).scalar()
    number = F.when(total > 0, F.pmod(F.xxhash64(F.lit(seed), F.col("id")), total))
    draws = df.sparkSession.range(1, n + 1).select(F.col("id").alias(name), number.alias("_number"))
    inside = (F.col("_number") < F.col("_end")) & (F.col("_number") >= F.col("_end") - F.col("_rows"))
    draws = draws.join(F.broadcast(counts), inside)  # at most ``ranges`` rows
    draws = draws.select(name, "_range", (F.col("_number") - F.col("_end") + F.col("_rows") + 1).alias("_place"))
    drawn = rows.join(draws.select("_range").distinct(), "_range", "left_semi")
    place = F.row_number().over(Window.partitionBy("_range").orderBy("_order", *df.columns))
    return drawn.withColumn("_place", place).join(draws, ["_range", "_place"]).select(name, *df.columns)
