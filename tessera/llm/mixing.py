"""Mixing sources to target weights by proportionate-fair (Pfair) scheduling.

Each source is cut into blocks of equal text volume. A source that is due a share w of the mixture may
place its i-th block (from 0) no earlier than slot floor(i / w) and must have placed it by slot
ceil((i + 1) / w). Earliest deadline first meets all of these windows, so at every slot each source is less
than one block from its share. The windows come from the exact weights, in whole numbers, so no error adds up.
"""

from __future__ import annotations

import heapq
import math
from array import array
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window


def schedule(weights: dict[str, float], blocks: dict[str, int]) -> dict[str, array]:
    """The slot of each of a source's ``blocks``; slots due to a source that has no more blocks stay free."""
    exact = {k: Fraction(w) for k, w in weights.items()}
    if min(exact.values()) <= 0:
        raise ValueError("every weight must be above 0")
    scale = math.lcm(*(w.denominator for w in exact.values()))
    parts = {k: int(w * scale) for k, w in exact.items()}
    total = sum(parts.values())
    waiting = [(0, k) for k in sorted(parts) if blocks[k]]  # release, source
    ready: list[tuple[int, str]] = []  # deadline, source
    placed = {k: array("q") for k in parts}
    slot = 0
    while waiting or ready:
        if not ready:
            slot = max(slot, waiting[0][0])
        while waiting and waiting[0][0] <= slot:
            _, k = heapq.heappop(waiting)
            heapq.heappush(ready, (-(-(len(placed[k]) + 1) * total // parts[k]), k))
        _, k = heapq.heappop(ready)
        placed[k].append(slot)
        if len(placed[k]) < blocks[k]:
            heapq.heappush(waiting, (len(placed[k]) * total // parts[k], k))
        slot += 1
    return placed


def mix_sources(
    docs: DataFrame,
    weights: dict[str | None, float] | None = None,
    flatten: float = 0.5,
    block_chars: int = 200_000,
    group_rows: int = 2000,
) -> DataFrame:
    """``docs`` with mix_block (the document's block in its source) and mix_slot (the block's place in the mixture).

    Reading by mix_slot gives each source its weight, to less than one block at every point, until a source
    has no more text; the others then keep their proportions. Every row is kept. ``weights`` must name each
    source that occurs; by default a source weighs its text volume to the power ``flatten``, which lifts
    small sources. A document lies in the block where it starts. Null text counts as one character, as does
    empty text; rows with a null source form a source of their own. Columns named mix_block or mix_slot are
    replaced.

    A source is dealt into groups of about ``group_rows`` rows by hash, so no task handles a whole source. Only
    the order of the blocks, not of the documents, is worked out in one place.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("mix_block", "mix_slot")]
    source = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    size = F.greatest(F.length("text"), F.lit(1)).cast("long")
    rows = docs.select(F.struct(*columns).alias("row"), source.alias("from"), size.alias("size"), F.xxhash64("text", *[c for c in ("doc_id",) if c in columns]).alias("hash"))
    found = rows.groupBy("from").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("chars")).collect()
    if not found:
        return docs.select(*columns, F.lit(0).cast("long").alias("mix_block"), F.lit(0).cast("long").alias("mix_slot"))
    if weights is None:
        given = {x["from"]: x["chars"] ** flatten for x in found}
    else:
        named = {"" if k is None else f"={k}": w for k, w in weights.items()}
        given = {x["from"]: named[x["from"]] for x in found}
    placed = schedule(given, {x["from"]: -(-x["chars"] // block_chars) for x in found})
    slots = spark.createDataFrame(
        pa.table(
            {
                "from": pa.array([k for k, at in placed.items() for _ in at], pa.string()),
                "block": pa.array([i for at in placed.values() for i in range(len(at))], pa.int64()),
                "slot": pa.array([slot for at in placed.values() for slot in at], pa.int64()),
            }
        )
    )

    dealt = F.ceil(F.col("n") / group_rows)
    sources = spark.createDataFrame(pa.table({"from": [x["from"] for x in found], "n": [x["n"] for x in found]}))
    rows = rows.join(F.broadcast(sources.select("from", dealt.alias("groups"))), "from")
    rows = rows.withColumn("group", F.pmod("hash", "groups"))
    earlier = Window.partitionBy("from").orderBy("group").rowsBetween(Window.unboundedPreceding, -1)
    groups = rows.groupBy("from", "group").agg(F.sum("size").alias("chars"))
    groups = groups.select("from", "group", F.coalesce(F.sum("chars").over(earlier), F.lit(0)).alias("start"))
    before = Window.partitionBy("from", "group").orderBy("hash").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0))).join(groups, ["from", "group"])
    block = F.floor((F.col("start") + F.col("before")) / block_chars)
    rows = rows.withColumn("block", block).join(slots, ["from", "block"])
    return rows.select("row.*", F.col("block").alias("mix_block"), F.col("slot").alias("mix_slot"))
