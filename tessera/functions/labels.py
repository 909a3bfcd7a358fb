"""Code-to-label and bucketing expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tessera.functions._cols import as_col

# Taxi payment codes and their labels; any other code, or NULL, is 'Other'.
PAYMENT_LABELS = {1: "Credit card", 2: "Cash", 3: "No charge"}

# Order size classes by amount: below 100 small, below 500 medium, else large.
ORDER_SIZE_EDGES = (100.0, 500.0)
ORDER_SIZE_LABELS = ("small", "medium", "large")

# Trip length classes by distance in miles: below 1 short, below 5 medium, else long.
TRIP_DISTANCE_EDGES = (1.0, 5.0)
TRIP_DISTANCE_LABELS = ("short", "medium", "long")


def code_label(code, labels: Mapping[int, str] = PAYMENT_LABELS, other: str = "Other") -> Column:
    """Map codes to labels; unknown codes and NULL give ``other``."""
    c = as_col(code)
    expr = None
    for k, v in labels.items():
        expr = F.when(c == k, v) if expr is None else expr.when(c == k, v)
    return expr.otherwise(other)


def bucketize(
    x,
    edges: Sequence[float],
    labels: Sequence[str],
    closed: str = "left",
    null_label: str | None = None,
) -> Column:
    """Label ``x`` by the interval it falls in.

    ``closed='left'`` puts a value equal to an edge in the upper class (``[lo, hi)``);
    ``closed='right'`` puts it in the lower class (``(lo, hi]``). NULL gives ``null_label``.
    """
    if len(labels) != len(edges) + 1:
        raise ValueError("need one more label than edges")
    if closed not in ("left", "right"):
        raise ValueError("closed must be 'left' or 'right'")
    c = as_col(x)
    expr = F.when(c.isNull(), F.lit(null_label))
    for edge, label in zip(edges, labels):
        expr = expr.when(c < edge if closed == "left" else c <= edge, label)
    return expr.otherwise(labels[-1])


def threshold_flag(x, threshold: float) -> Column:
    """True when strictly above ``threshold``; NULL gives False."""
    return F.coalesce(as_col(x) > threshold, F.lit(False))
