"""Compute once, reuse for several results, then release."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def kept(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` for the actions run inside the block, and release it afterwards.

    Plans are lazy, so anything that must reuse the kept copy has to run (an action or a write)
    before the block ends.
    """
    df.persist(level)
    try:
        yield df
    finally:
        df.unpersist()


def reuse(df: DataFrame, consumers: list[Callable[[DataFrame], object]], level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> list:
    """Run each consumer (which must perform an action) against one kept copy of ``df``."""
    with kept(df, level) as k:
        return [consume(k) for consume in consumers]
