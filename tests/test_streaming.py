"""Streaming jobs: restarts from saved progress never repeat output, and
late export files cannot roll a task back."""

from __future__ import annotations

import datetime as dt

from taskweave.sources.change_feed import PAGE_VERSION_SCHEMA
from taskweave.streaming.alerts import start_alert_stream
from taskweave.streaming.sync_stream import start_sync_stream

from tests.test_merge import NOW, _page, _state
from tests.test_telemetry import LOG_SCHEMA, _log


def test_alert_stream_restart_has_no_duplicates(spark, scratch):
    landing, sink, ckpt = f"{scratch}/logs", f"{scratch}/alerts", f"{scratch}/ckpt"
    first = [_log(1, 0, level="warn"), _log(2, 1, level="info"), _log(3, 2, level="error")]
    second = [_log(4, 3, level="fatal"), _log(5, -100, level="Warn")]  # one out of time order
    spark.createDataFrame(first, LOG_SCHEMA).write.parquet(f"{landing}/part=1")
    start_alert_stream(spark, f"{landing}/part=1", sink, ckpt).awaitTermination()
    assert sorted(r["log_id"] for r in spark.read.parquet(sink).collect()) == [1, 3]
    # A restart over the same files emits nothing new.
    start_alert_stream(spark, f"{landing}/part=1", sink, ckpt).awaitTermination()
    assert spark.read.parquet(sink).count() == 2


def test_alert_stream_picks_up_new_files(spark, scratch):
    landing, sink, ckpt = f"{scratch}/logs", f"{scratch}/alerts", f"{scratch}/ckpt"
    schema = spark.createDataFrame([], LOG_SCHEMA).schema
    spark.createDataFrame([_log(1, 0, level="warn")], schema).write.parquet(f"{landing}/a")
    start_alert_stream(spark, f"{landing}/*", sink, ckpt).awaitTermination()
    spark.createDataFrame([_log(2, 5, level="error"), _log(3, 6, level="debug")],
                          schema).write.parquet(f"{landing}/b")
    start_alert_stream(spark, f"{landing}/*", sink, ckpt).awaitTermination()
    start_alert_stream(spark, f"{landing}/*", sink, ckpt).awaitTermination()
    assert sorted(r["log_id"] for r in spark.read.parquet(sink).collect()) == [1, 2]


def test_sync_stream_keeps_newer_archived_version_and_serves_new_checkpoints(spark, scratch):
    exports, store = f"{scratch}/exports", f"{scratch}/store"
    t, since, initial = NOW - dt.timedelta(days=2), NOW - dt.timedelta(days=7), _state(spark)

    def land(name, *pages):
        spark.createDataFrame(list(pages), PAGE_VERSION_SCHEMA).write.parquet(f"{exports}/{name}")

    def sync(checkpoint, files="*"):
        start_sync_stream(spark, f"{exports}/{files}", store, f"{scratch}/{checkpoint}", initial,
                          since, NOW).awaitTermination()
        rows = spark.read.parquet(f"{store}/sync_outcomes").collect()
        return sorted((r["id"], r["outcome"]) for r in rows)

    land("f1", _page("p1", t, "First"))
    sync("one")
    archived = _page("p1", t + dt.timedelta(hours=5), "Gone")
    at = [f.name for f in PAGE_VERSION_SCHEMA].index("archived")
    land("f2", (*archived[:at], True, *archived[at + 1:]))
    sync("one")
    land("f3", _page("p1", t + dt.timedelta(hours=2), "Late"))
    assert sync("one")[-1] == ("p1", "stale")
    # A second stream over the same store counts its batches from 0 again.
    land("g1", _page("p9", t, "New"))
    assert ("p9", "created") in sync("two", "g*")
