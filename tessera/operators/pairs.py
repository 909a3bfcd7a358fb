"""Which items occur together in the same sets."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import run_dir, write_and_reload

SETS_AT_ONCE = 2048


def count_pairs(table: pa.Table, across: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs of items and the number of sets that hold both, for rows (set, item, block).

    With ``across`` only pairs of items from different blocks count.
    """
    sets, items = (np.unique(table[x].to_numpy(), return_inverse=True) for x in ("set", "item"))
    block = np.zeros(len(items[0]), np.int64)
    block[items[1]] = table["block"].to_numpy()
    order = np.argsort(sets[1], kind="stable")
    row, column = sets[1][order], items[1][order]
    together = np.zeros((len(items[0]), len(items[0])))
    for first in range(0, len(sets[0]), SETS_AT_ONCE):
        part = slice(*np.searchsorted(row, (first, first + SETS_AT_ONCE)))
        holds = np.zeros((SETS_AT_ONCE, len(items[0])), np.float32)  # counts up to SETS_AT_ONCE are exact
        holds[row[part] - first, column[part]] = 1
        together += holds.T @ holds
    wanted = np.triu(together > 0, 1)
    if across:
        wanted &= block[:, None] != block
    a, b = np.nonzero(wanted)
    return items[0][a], items[0][b], together[a, b].astype(np.int64)


def items_together(members: DataFrame, rows_at_once: int = 2_000_000, items_at_once: int = 1000) -> DataFrame:
    """(item_a, item_b, sets, lift) for all pairs item_a < item_b that occur in one set or more.

    ``members`` has set and item, whole numbers; repeated rows change nothing and rows with a null are left
    out. ``lift`` is how many times more sets hold both than if items were spread by chance.

    Sets are dealt into parts and items into blocks, and a task counts all pairs of two blocks in one part by
    multiplying the matrix of sets and items with itself. So a set that holds every item adds one row to a
    matrix in each task, rather than a row for each of its pairs, and no task grows with a set.
    """
    members = members.where("set is not null and item is not null")
    members = members.select(F.col("set").cast("long"), F.col("item").cast("long")).distinct()
    members = write_and_reload(members, run_dir(members.sparkSession, "sets"))
    holders = members.groupBy("item").agg(F.count(F.lit(1)).alias("holders"))
    rows, sets, items = members.agg(F.count(F.lit(1)), F.count_distinct("set"), F.count_distinct("item")).first()
    blocks, parts = math.ceil(max(1, items) / items_at_once), math.ceil(max(1, rows) / rows_at_once)

    block = F.pmod(F.xxhash64("item"), F.lit(blocks)).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.lit(blocks - 1)), lambda x: F.struct(F.least(x, "block").alias("low"), F.greatest(x, "block").alias("high")))
    dealt = members.withColumn("block", block).withColumn("with", F.explode(others))
    dealt = dealt.select("set", "item", "block", "with.*", F.pmod(F.xxhash64("set"), F.lit(parts)).alias("part"))

    def count(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("item_a", "item_b", "sets"), count_pairs(table, across=key[0] != key[1]))))

    pairs = dealt.groupBy("low", "high", "part").applyInArrow(count, "item_a long, item_b long, sets long")
    pairs = pairs.groupBy("item_a", "item_b").agg(F.sum("sets").alias("sets"))
    for side in ("a", "b"):
        pairs = pairs.join(holders.select(F.col("item").alias(f"item_{side}"), F.col("holders").alias(f"holders_{side}")), f"item_{side}")
    lift = F.col("sets") * F.lit(float(sets)) / (F.col("holders_a").cast("double") * F.col("holders_b"))
    return pairs.select("item_a", "item_b", "sets", lift.alias("lift"))
