"""Date and time expressions. Timestamps are wall-clock (``timestamp_ntz``); no time zone applies."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_col


def seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    return F.timestamp_diff("SECOND", as_col(start), as_col(end))


def duration_minutes(start, end) -> Column:
    """Whole-second difference divided by 60, as a double."""
    return seconds_between(start, end) / F.lit(60.0)


def weekday_number(t) -> Column:
    """1 = Sunday ... 7 = Saturday."""
    return F.dayofweek(as_col(t))


def weekday_name(t) -> Column:
    """Full English weekday name, e.g. ``Monday``."""
    return F.date_format(as_col(t), "EEEE")


def month_text(d) -> Column:
    """``yyyy-MM`` text of a date or timestamp."""
    return F.date_format(as_col(d), "yyyy-MM")


def parse_iso_date(s) -> Column:
    """Parse ``YYYY-MM-DD`` text; anything else (including empty text) gives NULL."""
    c = as_col(s)
    well_formed = c.rlike(r"^\d{4}-\d{2}-\d{2}$")
    return F.when(well_formed, F.try_to_date(c, "yyyy-MM-dd"))
