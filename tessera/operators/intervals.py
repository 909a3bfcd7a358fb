"""Counting what is under way at each moment, from starts and ends alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MINUTES_A_DAY = 1440
EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def under_way_by_minute(intervals: DataFrame, keys: Sequence[str], start: str, end: str) -> DataFrame:
    """(keys, minute, count): how many intervals are under way at the first instant of each minute.

    An interval counts from ``start`` (included) to ``end`` (not included), both wall-clock timestamps;
    minutes at which none is under way have no row, and intervals with a null end or start never count.

    Each interval adds one where it starts and takes one away where it ends, and the sums of these changes
    are added up along the day. Intervals are cut at midnight, so that every day stands alone with at most
    1440 changes for a key, however many intervals it has; nothing is compared with a list of minutes.
    """

    def minute(column: str):
        """The first full minute that is not before a time, counted from 1970."""
        micros = F.timestamp_diff("MICROSECOND", F.expr(EPOCH), F.col(column))
        return F.ceil(micros.cast("decimal(20,0)") / 60_000_000).cast("long")

    rows = intervals.select(*keys, minute(start).alias("_from"), minute(end).alias("_to")).where("_from < _to")
    first_day, last_day = (F.floor(x / MINUTES_A_DAY) for x in (F.col("_from"), F.col("_to") - 1))
    rows = rows.withColumn("_day", F.explode(F.sequence(first_day, last_day)))
    midnight = F.col("_day") * MINUTES_A_DAY
    changes = F.array(
        F.struct(F.greatest("_from", midnight).alias("at"), F.lit(1).alias("change")),
        F.struct(F.least("_to", midnight + MINUTES_A_DAY).alias("at"), F.lit(-1).alias("change")),
    )
    changes = rows.select(*keys, "_day", F.inline(changes)).groupBy(*keys, "_day", "at").agg(F.sum("change").alias("change"))
    day = Window.partitionBy(*keys, "_day").orderBy("at")
    level = changes.withColumns({"_count": F.sum("change").over(day), "_next": F.lead("at").over(day)}).where("_count > 0")
    level = level.withColumn("_minute", F.explode(F.sequence(F.col("at"), F.col("_next") - 1)))
    at = F.expr(f"{EPOCH} + make_dt_interval(0, 0, 0, 60) * _minute")
    return level.select(*keys, at.alias("minute"), F.col("_count").alias("count"))
