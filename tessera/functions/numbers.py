"""Numeric expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_col

# Working precision for half-up rounding: the double is first taken to ten decimal places, which
# removes binary representation error (2.675 is stored as 2.67499999...), and then rounded.
_EXACT = "decimal(28,10)"


def round_half_up(c, places: int) -> Column:
    """Round half away from zero on the decimal value, returned as a double; NULL from 1e18 upward."""
    return F.round(as_col(c).try_cast(_EXACT), places).cast("double")


def safe_divide(num, den) -> Column:
    """Division that gives NULL (not an error) when the divisor is zero or NULL."""
    return F.try_divide(as_col(num), as_col(den))
