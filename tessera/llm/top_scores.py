"""Exact top-k by inner product: Fagin's threshold algorithm over sorted per-dimension lists.

The rows are dealt into blocks of bounded size, and so are the queries; each task searches one block for
one block of queries, and each query's best rows of all blocks are ranked at the end. Inside a block every
dimension has a list sorted by value. A query walks down the lists of its dimensions (from the top for a
positive weight, from the bottom for a negative one), scores the rows that it meets, and stops when no row
further down can reach its k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

EXACT_IN_DOUBLE = 2.0**53


def scaled(vector: Column, scale: int) -> Column:
    """``vector`` as integers: floor(scale * x), x as double. Null if any component is null or not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(finite, F.transform(vector, lambda x: F.floor(x.cast("double") * float(scale))))


def best_rows(
    ids: np.ndarray, vectors: np.ndarray, order: np.ndarray, own: int, query: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` rows with the highest inner product, ties to the smaller id.

    ``order`` sorts each column of ``vectors``. The row with the id ``own`` takes no part.
    """
    n = len(ids)
    up, down = np.nonzero(query > 0)[0], np.nonzero(query < 0)[0]
    if not len(up) and not len(down):
        up = np.arange(min(1, len(query)))  # every score is zero: one list leads to all rows
    met = ids == own
    top_ids, top_scores = ids[:0], vectors[:0, 0]
    depth, step = 0, max(k, n // 64)
    while depth < n:
        end = min(n, depth + step)
        new = np.zeros(n, bool)
        new[order[n - end : n - depth, up]] = True
        new[order[depth:end, down]] = True
        rows = np.nonzero(new & ~met)[0]
        met |= new
        top_ids = np.concatenate((top_ids, ids[rows]))
        top_scores = np.concatenate((top_scores, vectors[rows] @ query))
        if len(top_ids) > k:
            kth = np.partition(top_scores, -k)[-k]
            top_ids, top_scores = top_ids[top_scores >= kth], top_scores[top_scores >= kth]
            best = np.lexsort((top_ids, -top_scores))[:k]
            top_ids, top_scores = top_ids[best], top_scores[best]
        depth, step = end, step * 2
        bound = vectors[order[n - end, up], up] @ query[up] + vectors[order[end - 1, down], down] @ query[down]
        if len(top_ids) == k and top_scores.min() > bound:  # an equal score further down could have a smaller id
            break
    return top_ids, top_scores


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = vectors.combine_chunks()
    sizes = np.diff(rows.offsets.to_numpy())
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = rows.flatten().to_numpy()
    return out


def top_scores(
    vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, block_rows: int = 8192, block_queries: int = 1024
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query row the ``k`` other rows with the highest score.

    ``vectors`` has vec_id and embedding; a score is the inner product of two ``scaled`` vectors. Queries
    with fewer than ``k`` other rows get all of them. Rows with a null vec_id and vectors that are null or
    hold null or non-finite components take no part. A vec_id that repeats counts once, with its smallest
    vector. Of two vectors of unequal length the shorter one is taken to end in zeros.
    """
    rows = vectors.select("vec_id", scaled(F.col("embedding"), scale).alias("vector"), is_query.alias("asks"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull())
    rows = rows.groupBy("vec_id").agg(F.min("vector").alias("vector"), F.max("asks").alias("asks"))
    counts = rows.agg(F.count(F.lit(1)).alias("rows"), F.count_if("asks").alias("queries")).first()
    blocks = max(1, math.ceil(counts["rows"] / block_rows))
    query_blocks = max(1, math.ceil(counts["queries"] / block_queries))

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    searched = rows.select("vec_id", "vector", dealt(blocks).alias("block")).withColumn("queries", every(query_blocks))
    asking = rows.where("asks").select("vec_id", "vector", dealt(query_blocks).alias("queries"))
    asking = asking.withColumn("block", every(blocks))

    def search(block: pa.Table, queries: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if len(block) and len(queries):
            width = max(1, *(int(np.diff(t["vector"].combine_chunks().offsets).max()) for t in (block, queries)))
            ids, values = block["vec_id"].to_numpy(), _matrix(block["vector"], width)
            asked = _matrix(queries["vector"], width)
            if float(np.abs(values).max()) * float(np.abs(asked).max()) * width < EXACT_IN_DOUBLE:
                values, asked = values.astype(float), asked.astype(float)  # exact, and several times faster
            order = np.argsort(values, axis=0)
            for own, query in zip(queries["vec_id"].to_numpy(), asked):
                best, scores = best_rows(ids, values, order, own, query, k)
                found.append((np.full(len(best), own), best, scores.astype(np.int64)))
        columns = [np.concatenate(x) for x in zip(*found)] or [np.zeros(0, np.int64)] * 3
        return pa.table(dict(zip(("query_id", "vec_id", "score"), (pa.array(x, pa.int64()) for x in columns))))

    found = (
        searched.groupBy("block", "queries")
        .cogroup(asking.groupBy("block", "queries"))
        .applyInArrow(search, "query_id long, vec_id long, score long")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
