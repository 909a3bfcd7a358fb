"""Near-duplicate embeddings: a pruned proximity graph built in overlapping shards, searched by range.

Equal vectors of a label are one node, however many rows hold them. Nodes are sharded by label and by their
nearest cluster centres, so that close nodes share a shard. Every shard builds its part of the graph; the
neighbour lists of a node from all its shards are united; then each node is searched for in its shards.
The links that the search reports are checked by their exact cosine. A sample of nodes is compared with
all others by brute force; if too many of its links are missing, nodes go to more shards and the search runs again.
If the widest search still misses too many, all pairs of a label are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.groups import connected_components
from tessera.llm.vector_graph import in_range, medoids, padded, pruned_neighbours
from tessera.workspace import run_dir, write_and_reload

SHARD_ROWS = 2000
MOST_CENTRES = 4096
SAMPLE_ROWS = 20_000
AUDITED = 256
WIDEST_OVERLAP = 16


def unit_rows(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of equal length as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)  # keeps the squares of huge and tiny values finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def fit_centres(sample: np.ndarray, count: int, rounds: int = 8) -> np.ndarray:
    """Cluster centres of unit vectors by k-means on the sphere."""
    centres = sample[np.random.default_rng(0).choice(len(sample), min(count, len(sample)), replace=False)]
    for _ in range(rounds):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(size > 0, sums / np.maximum(size, 1e-300), centres)
    return centres


def _sharded(nodes: DataFrame, centres: np.ndarray, overlap: int) -> DataFrame:
    """``nodes`` once for each of their ``overlap`` nearest centres; oversized shards are cut into slices.

    Every two slices of a shard meet in one part, so that no pair is lost and no part is larger than two slices.
    """
    overlap = min(overlap, len(centres))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                near = np.argsort(-(unit_rows(batch["vector"]) @ centres.T), axis=1)[:, :overlap]
                lists = pa.array(np.sort(near, axis=1).tolist(), pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, lists], [*batch.schema.names, "centres"])

    placed = nodes.mapInArrow(place, "node long, label string, vector array<double>, n long, centres array<long>")
    placed = placed.withColumn("centre", F.explode("centres"))
    sizes = placed.groupBy("label", "centre").agg(F.count(F.lit(1)).alias("rows"))
    sizes = sizes.select("label", "centre", F.ceil(F.col("rows") / (2 * SHARD_ROWS)).alias("slices"))
    placed = placed.join(sizes, ["label", "centre"]).withColumn("slice", F.pmod(F.xxhash64("node"), "slices"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1))
    placed = placed.withColumn("other", other)
    return placed.withColumns({"low": F.least("slice", "other"), "high": F.greatest("slice", "other")}).drop("other", "slices")


PART = ["label", "centre", "low", "high"]


def _build(part: pa.Table) -> pa.Table:
    """Edges of one part of the graph, in both directions."""
    nodes = part["node"].to_numpy()
    heads, tails = pruned_neighbours(unit_rows(part["vector"]))
    return pa.table({"node": nodes[np.concatenate((heads, tails))], "to": nodes[np.concatenate((tails, heads))]})


def _roots(parents: np.ndarray) -> np.ndarray:
    while (parents != (up := parents[parents])).any():
        parents = up
    return parents


def _unite(parents: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``parents`` after joining a[i] with b[i] for every i."""
    while True:
        parents = _roots(parents)
        high, low = np.maximum(parents[a], parents[b]), np.minimum(parents[a], parents[b])
        apart = high != low
        if not apart.any():
            return parents
        a, b = a[apart], b[apart]
        np.minimum.at(parents, high[apart], low[apart])


def _search(least: float, part: pa.Table, block: int = 256, exact: bool = False) -> pa.Table:
    """For each node of a part: how many rows and nodes it links to there (each pair counted in one part), and its group.

    If ``exact``, all pairs are compared instead of searching in the graph.
    """
    part = part.sort_by("node")
    nodes, vectors = part["node"].to_numpy(), unit_rows(part["vector"])
    weight, slices = part["n"].to_numpy(), part["slice"].to_numpy()
    places = np.array(part["centres"].to_pylist(), np.int64)
    centre, low, high = (part[c][0].as_py() for c in ("centre", "low", "high"))
    tails = part["neighbours"].combine_chunks()
    heads = np.repeat(np.arange(len(nodes)), np.diff(tails.offsets.to_numpy()))
    tails = tails.flatten().to_numpy()
    at = np.minimum(np.searchsorted(nodes, tails), len(nodes) - 1)
    here = nodes[at] == tails
    lists, starts = padded(heads[here], at[here], len(nodes)), medoids(vectors)
    links, near, parents = np.zeros(len(nodes), np.int64), np.zeros(len(nodes), np.int64), np.arange(len(nodes))
    for first in range(0, len(nodes), block):
        own = np.arange(first, min(len(nodes), first + block))
        if exact:
            asks, found = np.nonzero((vectors[own] @ vectors.T >= least) & (own[:, None] != np.arange(len(nodes))))
        else:
            asks, found = in_range(vectors, lists, own, starts, least)
        asks = own[asks]
        common = (places[asks][:, :, None] == places[found][:, None, :]).any(axis=2)
        counted = np.where(common, places[asks], np.iinfo(np.int64).max).min(axis=1) == centre
        counted &= (slices[asks] != slices[found]) | (low == high)
        np.add.at(links, asks[counted], weight[found[counted]])
        np.add.at(near, asks[counted], 1)
        parents = _unite(parents, asks, found)
    return pa.table({"node": nodes, "links": links, "near": near, "root": nodes[_roots(parents)]})


def _missing_share(nodes: DataFrame, found: DataFrame, least: float) -> float:
    """Share of its neighbours that the search missed, averaged over those of ``AUDITED`` nodes that have any."""
    sample = nodes.join(found, "node").orderBy(F.xxhash64("node")).limit(AUDITED).toArrow()
    asked, labels = unit_rows(sample["vector"]), np.array(sample["label"].to_pylist())
    own = sample["node"].to_numpy()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(own), np.int64)
        for batch in batches:
            if len(batch):
                close = asked @ unit_rows(batch["vector"]).T >= least
                close &= (labels[:, None] == np.array(batch["label"].to_pylist())) & (own[:, None] != batch["node"].to_numpy())
                total += close.sum(axis=1)
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(total)], ["node", "near"])

    rows = nodes.mapInArrow(count, "node long, near long").groupBy("node").agg(F.sum("near").alias("near")).collect()
    got = dict(zip(own.tolist(), sample["near"].to_pylist()))
    missing = [1 - min(1, got[row["node"]] / row["near"]) for row in rows if row["near"]]
    return sum(missing) / len(missing) if missing else 0.0


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.98, min_recall: float = 0.95) -> DataFrame:
    """(vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Two rows are linked if their labels are equal and not null and the cosine of their vectors, in double
    precision, is at least ``min_cosine``. n_links counts the other rows linked directly; component_id is the
    smallest vec_id that links reach; kept marks the row that stands for its group. Vectors that are null or
    zero or hold null or non-finite components have no links, nor have vectors compared with others of
    another length. Rows that repeat are linked to each other. A null vec_id is the smallest of its group only
    if no other is there. No link below ``min_cosine`` is reported; of those above, a sample must show a
    recall of ``min_recall``, or the search is widened and at last all pairs are compared.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "vectors")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists("embedding", lambda x: x != 0) & F.col("label").isNotNull()
    label = F.concat_ws(":", F.size("embedding"), F.col("label").cast("string"))
    rows = vectors.select(
        "vec_id", F.when(usable, F.col("embedding").cast("array<double>")).alias("vector"), F.when(usable, label).alias("label")
    )
    nodes = rows.where("vector is not null").groupBy("label", "vector").agg(
        F.min("vec_id").alias("lowest"), F.count(F.lit(1)).alias("n")
    )
    nodes = write_and_reload(nodes.withColumn("node", F.monotonically_increasing_id()), f"{folder}/nodes")
    graph = nodes.select("node", "label", "vector", "n")
    widths = nodes.groupBy(F.size("vector").alias("width"), "label").count().groupBy("width").agg(F.max("count").alias("most"))
    links = spark.createDataFrame([], "node long, links long, near long, root long")
    for width, most in sorted((x["width"], x["most"]) for x in widths.collect()):
        links = links.union(_links(graph.where(F.size("vector") == width), most, min_cosine, min_recall, f"{folder}/{width}"))

    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes = nodes.join(counts, "node", "left").join(groups, "node", "left")
    nodes = write_and_reload(nodes.withColumn("component", F.coalesce("component", "node")), f"{folder}/linked")
    lowest = nodes.groupBy("component").agg(F.min("lowest").alias("component_id"))
    nodes = nodes.join(lowest, "component").select(
        "label", "vector", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), "component_id"
    )
    out = rows.join(nodes, ["label", "vector"], "left")
    component = F.coalesce("component_id", "vec_id")
    return out.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links(graph: DataFrame, most: int, least: float, min_recall: float, folder: str) -> DataFrame:
    """(node, links, near, root) from every part, with as much overlap as the audit asks for."""
    rows = graph.count()
    sample = graph.select("vector").sample(min(1.0, SAMPLE_ROWS / rows), seed=42).limit(2 * SAMPLE_ROWS).toArrow()
    overlap = 2
    while True:
        count = min(MOST_CENTRES, math.ceil(overlap * most / SHARD_ROWS), max(1, len(sample)))
        centres = fit_centres(unit_rows(sample["vector"]), count) if len(sample) else np.ones((1, 1))
        parts = write_and_reload(_sharded(graph, centres, overlap), f"{folder}/parts-{overlap}")
        edges = parts.groupBy(*PART).applyInArrow(_build, "node long, to long")
        lists = edges.groupBy("node").agg(F.collect_set("to").alias("neighbours"))
        lists = parts.join(lists, "node", "left").withColumn("neighbours", F.coalesce("neighbours", F.array().cast("array<long>")))
        found = lists.groupBy(*PART).applyInArrow(lambda part: _search(least, part), "node long, links long, near long, root long")
        found = write_and_reload(found, f"{folder}/found-{overlap}")
        linked = found.groupBy("node").agg(F.sum("near").alias("near"))
        if _missing_share(graph, linked, least) <= 1 - min_recall:
            return found
        if count <= overlap or overlap >= WIDEST_OVERLAP:
            break
        overlap *= 2
    pairs = _sharded(graph, centres[:1], 1).withColumn("neighbours", F.array().cast("array<long>"))  # all slices meet
    found = pairs.groupBy(*PART).applyInArrow(lambda part: _search(least, part, exact=True), "node long, links long, near long, root long")
    return write_and_reload(found, f"{folder}/found-exact")
