"""Where jobs keep the tables they write.

Jobs that must materialise a table (to cut lineage, to share it between reports, or because writing
it is the point of the job) write under the folder named by ``spark.checkpoint.dir``. On a cluster
that setting names shared storage every executor can reach; the library never falls back to a
machine-local temporary folder. Each run gets its own sub-folder so concurrent runs never collide.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The shared folder configured for this session (``spark.checkpoint.dir``, or the checkpoint
    folder already set on the SparkContext)."""
    path = spark.conf.get(CHECKPOINT_KEY, None)
    if not path:
        try:
            sc = spark.sparkContext
            path = sc.getConf().get(CHECKPOINT_KEY, None) or sc.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            path = None
    if not path:
        raise RuntimeError(
            f"{CHECKPOINT_KEY} is not set: configure a folder on shared storage that every executor "
            "can reach, or pass an explicit output path"
        )
    return path.rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def write_and_reload(df: DataFrame, path: str, fmt: str = "parquet") -> DataFrame:
    """Write ``df`` to ``path`` (replacing it) and return the stored copy.

    Reading the stored copy back cuts the lineage: later stages, and task retries after an executor
    loss, start from the written files instead of recomputing the whole plan.
    """
    df.write.mode("overwrite").format(fmt).save(path)
    return df.sparkSession.read.format(fmt).schema(df.schema).load(path)

