"""Ranking the nodes of a network."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.workspace import run_dir, write_and_reload


def centrality(links: DataFrame, follow: float = 0.85, tolerance: float = 1e-5, most_steps: int = 200) -> DataFrame:
    """(node, centrality): where someone who keeps following ``links`` spends the time in the long run.

    ``links`` has source, target and share; the shares of a source add up to 1. At every step the walker
    follows a link with the chance ``follow`` and otherwise starts again at any node; so does one who stands
    where no link leads on. Centrality is above 0 and adds up to 1.

    Each step joins the links with the values so far and stores the new ones, which also keeps the plan
    short. The steps end once no value can be further than ``tolerance`` of itself from the exact one.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "centrality")
    links = write_and_reload(links.select("source", "target", "share"), f"{folder}/links")
    nodes = links.select(F.explode(F.array("source", "target")).alias("node")).distinct()
    nodes = write_and_reload(nodes, f"{folder}/nodes")
    n = nodes.count()
    values = nodes.withColumn("centrality", F.lit(1.0 / max(1, n)))
    least = (1 - follow) / max(1, n)  # no exact value is lower
    for step in range(most_steps):
        moved = values.withColumnRenamed("node", "source").join(links, "source").groupBy("target")
        moved = moved.agg((follow * F.sum(F.col("centrality") * F.col("share"))).alias("arrived")).withColumnRenamed("target", "node")
        moved = values.join(moved, "node", "left").na.fill(0.0, ["arrived"])
        moved = write_and_reload(moved, f"{folder}/step-{step}")
        arrived = moved.agg(F.sum("arrived")).first()[0] or 0.0
        again = F.col("arrived") + (1 - arrived) / max(1, n)  # all others start anew, at any node alike
        change = moved.agg(F.sum(F.abs(again - F.col("centrality")))).first()[0] or 0.0
        values = moved.select("node", again.alias("centrality"))
        if change * follow / (1 - follow) <= tolerance * least:
            return values
    raise RuntimeError(f"centrality did not settle within {most_steps} steps")
