"""Cheap equality checks between two results, for jobs that must confirm a write or a rewrite."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def multiset_fingerprint(df: DataFrame) -> tuple:
    """Row count and two order-independent sums of per-row 64-bit hashes.

    One map-side aggregate, no shuffle of the rows. Equal multisets always give equal fingerprints;
    different ones collide with negligible probability. The sums are exact (38-digit decimals).
    """
    cols = [F.col(c) for c in df.columns]
    row = F.struct(*cols)
    first = F.xxhash64(F.lit(17), row).cast("decimal(38,0)")
    second = F.xxhash64(F.lit(91), row, F.hash(row)).cast("decimal(38,0)")
    return tuple(df.agg(F.count(F.lit(1)), F.sum(first), F.sum(second)).first())


def same_rows(a: DataFrame, b: DataFrame) -> bool:
    """True when both hold the same multiset of rows (columns matched by name)."""
    b = b.select(*a.columns)
    return multiset_fingerprint(a) == multiset_fingerprint(b)
