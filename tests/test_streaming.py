"""Streaming click jobs on small landed files: late and re-delivered events, and restarts."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

from tessera import workspace
from tessera.sources.schemas import CLICK_EVENTS
from tessera.streaming import clicks


def _land(spark, landing, name, rows):
    df = spark.createDataFrame(rows, CLICK_EVENTS)
    df.coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")


def _event(i, day, ingest_day, kind="view"):
    return (i, 100 + i % 3, kind, dt.date(2024, 1, day), 30, dt.datetime(2024, 1, ingest_day, 12))


def test_daily_counts_are_exact_across_restarts(spark):
    base = workspace.run_dir(spark, "stream-test")
    landing, out, ckpt = f"{base}/landing", f"{base}/counts", f"{base}/checkpoint"
    _land(spark, landing, "d1", [_event(1, 1, 1), _event(2, 1, 1, "click"), _event(3, 2, 2)])
    clicks.run_daily_counts(spark, landing, out, ckpt, files_per_batch=1)
    first = Counter({(str(r[0]), r[1]): r[2] for r in clicks.latest_counts(spark, out).collect()})
    assert first == Counter({("2024-01-01", "view"): 1, ("2024-01-01", "click"): 1, ("2024-01-02", "view"): 1})
    # A restart sees new files only: a late event for day 1 and a re-delivered copy of event 3.
    _land(spark, landing, "d9", [_event(4, 1, 9), _event(3, 2, 9)])
    clicks.run_daily_counts(spark, landing, out, ckpt, files_per_batch=1)
    second = {(str(r[0]), r[1]): r[2] for r in clicks.latest_counts(spark, out).collect()}
    assert second == {("2024-01-01", "view"): 2, ("2024-01-01", "click"): 1, ("2024-01-02", "view"): 1}


def test_incremental_append_adds_each_event_once(spark):
    base = workspace.run_dir(spark, "append-stream-test")
    landing, store, ckpt = f"{base}/landing", f"{base}/store", f"{base}/checkpoint"
    _land(spark, landing, "d1", [_event(1, 1, 1), _event(1, 1, 1), _event(2, 1, 1)])
    clicks.run_incremental_append(spark, landing, store, ckpt, files_per_batch=1)
    batches_before = set(os.listdir(store.removeprefix("file:")))
    _land(spark, landing, "d2", [_event(2, 1, 2), _event(3, 2, 2)])
    clicks.run_incremental_append(spark, landing, store, ckpt, files_per_batch=1)
    ids = Counter(r["event_id"] for r in clicks.read_store(spark, store).collect())
    assert ids == Counter({1: 1, 2: 1, 3: 1})
    assert batches_before < set(os.listdir(store.removeprefix("file:")))


def test_nothing_landed_gives_empty_results(spark):
    base = workspace.run_dir(spark, "stream-empty-test")
    assert clicks.latest_counts(spark, f"{base}/counts").count() == 0
    assert clicks.read_store(spark, f"{base}/store").count() == 0
