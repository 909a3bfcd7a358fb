"""Clickstream as a stream: exact daily counts per event type, and a de-duplicating append store.

Both jobs read a folder of Parquet files as they land (arrival order) and process each micro-batch
with ``foreachBatch``; Structured Streaming keeps the progress (which files are done) in a
checkpoint folder, so a restart resumes after the last committed micro-batch.

Each micro-batch:

1. drops repeated copies of an event inside the batch with a batch aggregate, which combines
   map-side, so even a copy group holding a large share of the batch collapses before any shuffle;
2. drops events already stored: an anti-join on ``(event_date, event_id)`` against the store, which
   only reads the store partitions of the dates the batch touches (a re-delivered copy carries its
   original event date), found by a semi-join that Spark prunes partitions with;
3. writes the new events under ``batch=<n>/event_date=<d>`` of the store. Earlier batch folders are
   never rewritten; a retried batch excludes and rewrites only its own folder, so no event is
   stored twice and none is lost.

The daily counts job adds the per-(date, type) counts of each batch's new events to the previous
counts and stores the result under ``epoch=<n>``; the counts table is one row per date and type.
No streaming state holds the event ids, so memory does not grow with the number of events seen.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.sources.schemas import CLICK_EVENTS

EVENT_COLUMNS = CLICK_EVENTS.fieldNames()
_STORE_SCHEMA = StructType(
    [f for f in CLICK_EVENTS.fields if f.name != "event_date"]
    + [StructField("batch", LongType(), True), CLICK_EVENTS["event_date"]]
)
_COUNTS_SCHEMA = "event_date date, event_type string, events long, epoch long"


def _stream(spark: SparkSession, source_dir: str, files_per_batch: int) -> DataFrame:
    return (
        spark.readStream.schema(CLICK_EVENTS)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", True)
        .parquet(source_dir)
    )


def _read_if_there(spark: SparkSession, schema, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None if the path does not exist; any other error is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def _stored(spark: SparkSession, store_dir: str) -> DataFrame | None:
    return _read_if_there(spark, _STORE_SCHEMA, store_dir)


def store_new_events(batch: DataFrame, store_dir: str, epoch: int) -> DataFrame:
    """Store the batch's events whose id is not stored yet (one copy each); returns them as stored."""
    spark = batch.sparkSession
    fresh = batch.select(*EVENT_COLUMNS).dropDuplicates(["event_id"])
    stored = _stored(spark, store_dir)
    if stored is not None:
        earlier = stored.filter(F.col("batch") != epoch).select("event_date", "event_id")
        # Distinct calendar dates of one batch: a few hundred rows at most, copied to every executor,
        # which also lets Spark prune the store's date partitions.
        touched = F.broadcast(fresh.select("event_date").distinct())
        seen = earlier.join(touched, "event_date", "left_semi")
        fresh = fresh.join(seen, ["event_date", "event_id"], "left_anti")
    target = f"{store_dir}/batch={epoch}"
    fresh.hint("rebalance", "event_date").write.mode("overwrite").partitionBy("event_date").parquet(target)
    return spark.read.schema(CLICK_EVENTS).parquet(target).select(*EVENT_COLUMNS)


def run_incremental_append(
    spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str, files_per_batch: int = 128
) -> None:
    """Append every landed file's new events to the store, resuming from the checkpoint."""
    query = (
        _stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(lambda batch, epoch: store_new_events(batch, store_dir, epoch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """All events in the append store, one row per stored event (none if nothing was stored)."""
    stored = _stored(spark, store_dir)
    if stored is None:
        return spark.createDataFrame([], CLICK_EVENTS)
    return stored.select(*EVENT_COLUMNS)


def daily_counts(events: DataFrame) -> DataFrame:
    """Distinct events per (event_date, event_type), as a batch query over a table."""
    return (
        events.dropDuplicates(["event_id"])
        .groupBy("event_date", "event_type")
        .agg(F.count(F.lit(1)).alias("events"))
    )


def _counts_before(spark: SparkSession, out_dir: str, epoch: int) -> DataFrame | None:
    stored = _read_if_there(spark, _COUNTS_SCHEMA, out_dir)
    if stored is None:
        return None
    stored = stored.filter(F.col("epoch") < epoch)
    last = stored.agg(F.max("epoch")).first()[0]
    if last is None:
        return None
    return stored.filter(F.col("epoch") == last).select("event_date", "event_type", "events")


def update_counts(batch: DataFrame, store_dir: str, out_dir: str, epoch: int) -> None:
    """Add the counts of the batch's new events to the previous counts; store them as ``epoch``."""
    spark = batch.sparkSession
    added = store_new_events(batch, store_dir, epoch)
    increments = added.groupBy("event_date", "event_type").agg(F.count(F.lit(1)).alias("events"))
    previous = _counts_before(spark, out_dir, epoch)
    total = increments if previous is None else previous.unionByName(increments)
    merged = total.groupBy("event_date", "event_type").agg(F.sum("events").alias("events"))
    merged.write.mode("overwrite").parquet(f"{out_dir}/epoch={epoch}")


def run_daily_counts(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 128,
    store_dir: str | None = None,
) -> None:
    """Process every file landed so far (resuming from the checkpoint) and store the counts.

    ``store_dir`` (default: beside the checkpoint) keeps the ids already counted.
    """
    store_dir = store_dir or f"{checkpoint_dir.rstrip('/')}_events"
    query = (
        _stream(spark, source_dir, files_per_batch)
        .writeStream.foreachBatch(lambda batch, epoch: update_counts(batch, store_dir, out_dir, epoch))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def latest_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts stored by the most recent micro-batch (none if no batch ran)."""
    stored = _read_if_there(spark, _COUNTS_SCHEMA, out_dir)
    if stored is None:
        return spark.createDataFrame([], _COUNTS_SCHEMA).drop("epoch")
    last = stored.agg(F.max("epoch")).scalar()
    return stored.filter(F.col("epoch") == last).select("event_date", "event_type", "events")
