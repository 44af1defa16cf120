"""The sync pass run continuously over newly landed export files.

Each micro-batch of page versions goes through ``plans.sync.sync_batch``
inside ``foreachBatch`` and is committed to a ``TableStore`` under the ids of
the stream and the micro-batch, the cursor last.  The stream's checkpoint records which
files were consumed, so a stopped stream resumes where it left off; a
micro-batch replayed after a failure finds its batch id already committed
and writes nothing twice.  A stream with a new checkpoint has an id of its own,
so its batches are never taken for those of an earlier one.

The store also keeps the newest version seen of every page, whatever became of
it.  Older versions (late exports) are stale, also when the newer one was
archived, skipped or failed.  Unchanged pages are skipped by their fingerprint,
so an A -> B -> A edit still lands.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskweave.plans.sync import (
    HierarchyState, commit_sync, compact_tables, current_cursor, current_state, sync_batch,
)
from taskweave.sources.change_feed import PAGE_VERSION_SCHEMA
from taskweave.sources.store import TableStore


def split_late(store: TableStore, batch: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Versions of ``batch`` that are not older than the newest one seen of
    their page, outcomes of pages that have only older ones, and the newest
    versions seen so far (id, newest) of these pages."""
    newest = batch.groupBy("id").agg(F.max("last_edited_time").alias("newest"))
    seen = store.read("seen_versions", keys=newest)
    if seen is None:
        seen = newest.limit(0)
    before = seen.withColumnRenamed("newest", "before")
    late = F.coalesce(F.col("last_edited_time") < F.col("before"), F.lit(False))
    fresh = batch.join(before, "id", "left").where(~late).select(batch.columns)
    stale = newest.join(before, "id").where("newest < before").select(
        "id", F.lit("stale").alias("outcome"), F.lit(None).cast("string").alias("detail"),
        F.lit(None).cast("string").alias("task_id"))
    return fresh, stale, seen.unionByName(newest).groupBy("id").agg(F.max("newest").alias("newest"))


def start_sync_stream(spark: SparkSession, exports_path: str, store_root: str,
                      checkpoint_path: str, initial: HierarchyState, since: dt.datetime,
                      now: dt.datetime | None = None, available_now: bool = True,
                      processing_time: str = "60 seconds",
                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Start the sync stream over Parquet export files at ``exports_path``.

    ``available_now`` runs what has landed and stops; otherwise a batch
    runs every ``processing_time``.  ``now`` fixes the clock of the pass
    (tests); by default each batch uses the wall clock.
    """
    store = TableStore(spark, store_root)

    def process(batch: DataFrame, batch_id: int) -> None:
        stream_id = spark.read.json(f"{checkpoint_path}/metadata").first()["id"]
        key = f"{stream_id}-{batch_id:012d}"
        if store.is_committed(key):
            return
        clock = now or dt.datetime.now(dt.timezone.utc)
        state = current_state(store, initial, batch)
        previous = current_cursor(store, since)
        # Files are tracked by the checkpoint, so late exports are read
        # whole, and the cursor only moves forward.
        fresh, stale, seen = split_late(store, batch)
        result = sync_batch(state, fresh, since, clock)
        forward = result.cursor.withColumn(
            "last_synced_at", F.greatest(F.col("last_synced_at"), F.lit(previous)))
        result = replace(result, cursor=forward, outcomes=result.outcomes.unionByName(stale))
        commit_sync(store, result, key, clock, {"seen_versions": (seen, batch)})
        compact_tables(store)
        store.compact("seen_versions")

    reader = spark.readStream.schema(PAGE_VERSION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    versions = reader.parquet(exports_path)
    writer = versions.writeStream.foreachBatch(process).option(
        "checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime=processing_time)
    return writer.start()


def run_sync_stream(spark: SparkSession, exports_path: str, store_root: str,
                    checkpoint_path: str, initial: HierarchyState, since: dt.datetime,
                    now: dt.datetime | None = None) -> DataFrame:
    """Sync everything that has landed, then return the outcomes of every
    committed batch (with its ``batch`` id)."""
    query = start_sync_stream(spark, exports_path, store_root, checkpoint_path, initial,
                              since, now)
    query.awaitTermination()
    return spark.read.parquet(f"{store_root}/sync_outcomes")
