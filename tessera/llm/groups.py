"""Connected groups of alike rows, without listing the pairs inside a group.

Near-duplicate operators put every node under several keys so that alike nodes share a key. A key can hold
thousands of nodes that are all alike; their pairs grow with the square of the group, while a group is
known as soon as its nodes hang together. ``group_alike`` therefore compares in two steps:

1. each node of a key with the smallest node of that key (as many comparisons as nodes);
2. only the nodes that step 1 left outside their key's main group with the nodes of that key that are
   still in another group.

Every pair that shares a key and is alike ends in one group, so the result equals that of all pairs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.workspace import run_dir, write_and_reload


def shared_keys(keys: DataFrame) -> DataFrame:
    """Rows of ``keys`` (key, node, ...) whose key holds more than one row; one shuffle, spills to disk."""
    return (
        keys.withColumn("_rows", F.count(F.lit(1)).over(Window.partitionBy("key")))
        .where("_rows > 1")
        .drop("_rows")
    )


def _is_forest(links: DataFrame) -> bool:
    """Whether every node has one link and no link ends in a node that links on."""
    counts = links.agg(F.count("hi").alias("n"), F.countDistinct("hi").alias("d")).first()
    if counts["n"] != counts["d"]:
        return False
    ends = links.select(F.col("lo").alias("hi")).distinct()
    return links.join(ends, "hi", "left_semi").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); the component is its smallest node.

    Alternates two steps until only stars are left: each node hands its larger neighbours to its
    smallest neighbour, then does the same with its smaller ones. The number of rounds grows with the
    logarithm of the longest chain. Each round is written to the shared folder, which cuts the lineage.
    """
    folder = run_dir(edges.sparkSession, "components")
    links = edges.select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).where("hi <> lo")
    links = write_and_reload(links.distinct(), f"{folder}/0")
    step = 0
    while not _is_forest(links):
        step += 1
        both = links.union(links.select("lo", "hi"))
        lowest = both.groupBy("hi").agg(F.min("lo").alias("low")).select("hi", F.least("hi", "low").alias("low"))
        large = both.join(lowest, "hi").where("lo > hi").select(F.col("lo").alias("hi"), F.col("low").alias("lo"))
        large = large.distinct()
        lowest = large.groupBy("hi").agg(F.min("lo").alias("low"))
        small = large.join(lowest, "hi").where("lo <> low").select(F.col("lo").alias("hi"), "low")
        links = write_and_reload(small.union(lowest).toDF("hi", "lo").distinct(), f"{folder}/{step}")
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)


def group_alike(
    members: DataFrame,
    alike: Callable[[Column, Column], Column],
    verify: Callable[[DataFrame], DataFrame] = lambda pairs: pairs,
) -> DataFrame:
    """(node, component) of the nodes that are alike to another one.

    ``members`` has one row (key, node, value) for each node of a key; ``alike`` compares two values.
    ``verify`` may filter the distinct pairs of nodes (a, b, ...) further, with data too large to travel with
    every key. Nodes alike to none are left out.
    """
    folder = run_dir(members.sparkSession, "alike")
    members = write_and_reload(members.select("key", "node", "value"), f"{folder}/members")
    pivots = members.groupBy("key").agg(F.min(F.struct("node", "value")).alias("pivot"))
    pivoted = members.join(pivots, "key").where(F.col("node") != F.col("pivot.node"))
    near = F.coalesce(alike(F.col("value"), F.col("pivot.value")), F.lit(False))
    compared = pivoted.select(F.col("node").alias("a"), F.col("pivot.node").alias("b"), near.alias("near")).distinct()
    compared = write_and_reload(compared, f"{folder}/compared")
    star = compared.where("near").select("a", "b")
    groups = write_and_reload(connected_components(verify(star)), f"{folder}/groups")

    def placed(rows: DataFrame, node: str, group: str) -> DataFrame:
        joined = rows.join(groups.toDF(node, group), node, "left")
        return joined.withColumn(group, F.coalesce(group, node))

    # Most keys of a large group have the same smallest node, so there are far fewer such pairs than rows.
    apart = placed(placed(compared.select("a", "b"), "a", "a_group"), "b", "main").where("a_group <> main")
    apart = write_and_reload(apart.select("a", F.col("b").alias("pivot"), "a_group", "main"), f"{folder}/apart")
    if apart.isEmpty():
        return groups
    a_side = pivoted.select("key", F.col("node").alias("a"), F.col("value").alias("a_value"), F.col("pivot.node").alias("pivot"))
    a_side = write_and_reload(a_side.join(apart, ["a", "pivot"]).drop("pivot"), f"{folder}/open")
    b_side = members.join(a_side.select("key").distinct(), "key", "left_semi")
    b_side = placed(b_side.select("key", F.col("node").alias("b"), F.col("value").alias("b_value")), "b", "b_group")
    pairs = a_side.join(b_side, "key").where("a_group <> b_group and (b_group = main or a > b)")  # each pair once
    pairs = pairs.where(alike(F.col("a_value"), F.col("b_value")))
    ends = [F.struct(F.col(x).alias("node"), F.col(f"{x}_group").alias("group")) for x in "ab"]
    pairs = pairs.select(F.greatest(*ends).alias("high"), F.least(*ends).alias("low")).distinct()
    pairs = pairs.selectExpr("high.node a", "low.node b", "high.group a_group", "low.group b_group")
    pairs = verify(pairs.join(star, ["a", "b"], "left_anti"))  # step 1 has rejected the pairs that it knows
    more = pairs.select(F.col("a_group").alias("a"), F.col("b_group").alias("b")).distinct()
    more = write_and_reload(more, f"{folder}/more")
    if more.isEmpty():
        return groups
    return connected_components(groups.toDF("a", "b").union(more))
