"""Operations followed while the service log streams in.

Every micro-batch stores the events of its operations by day, then folds the
operations that it can have changed once more, from the stored events of the
days that they ran on.  What an operation comes to depends on the times of its
events and not on when they arrive: a late first start or an earlier end simply
replaces what was known.  The report takes each operation's newest row, so none
appears twice.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from taskweave.operators.telemetry import LIFECYCLE

TIMEOUT = dt.timedelta(hours=24)
BEGIN = "struct<ts: timestamp, log_id: bigint, operation_type: string, service: string>"
EVENTS = "operation_id string, event_kind string, ts timestamp, log_id bigint, step_name string"
OUTCOMES = (f"operation_id string, begin {BEGIN}, end struct<ts: timestamp, log_id: bigint, event_kind: string>, "
            "steps bigint, last_step string")


def first_starts(logs: DataFrame) -> DataFrame:
    """The first start of every operation in ``logs``: operation_id, begin."""
    return logs.where((F.col("event_kind") == "start") & F.col("correlation_id").isNotNull()).groupBy(
        F.col("correlation_id").alias("operation_id")).agg(
        F.min(F.struct("ts", "log_id", "operation_type", "service")).alias("begin"))


def fold_operations(events: DataFrame, begins: DataFrame, timeout: dt.timedelta = TIMEOUT) -> DataFrame:
    """One row per operation of ``begins`` (operation_id, begin): its first end
    within ``timeout`` of its start, if any, the number of its steps until then
    and the name of the last.

    Every fold is an aggregate that Spark starts before the shuffle, so an
    operation may have any number of events.
    """
    def at(place: str = "") -> Column:
        return F.struct(F.col(f"{place}ts"), F.col(f"{place}log_id"))

    during = events.join(begins, "operation_id").where(
        (at() > at("begin.")) & (F.col("ts") <= F.col("begin.ts") + F.lit(timeout)))
    ends = during.where(F.col("event_kind").isin("complete", "fail")).groupBy("operation_id").agg(
        F.min(F.struct("ts", "log_id", "event_kind")).alias("end"))
    steps = during.where("event_kind = 'step'").join(ends, "operation_id", "left").where(
        F.col("end").isNull() | (at() < at("end."))).groupBy("operation_id").agg(
        F.count("*").alias("steps"), F.max(F.struct("ts", "log_id", "step_name"))["step_name"].alias("last_step"))
    return begins.join(ends, "operation_id", "left").join(steps, "operation_id", "left").select(
        "operation_id", "begin", "end", F.coalesce("steps", F.lit(0)).cast("bigint").alias("steps"), "last_step")


def read_operations(spark: SparkSession, root: str, timeout: dt.timedelta = TIMEOUT) -> DataFrame:
    """The report under ``root``: one row per operation that has ended or that was
    given up, because the log goes on for more than ``timeout`` after its start."""
    known = spark.read.schema(f"{OUTCOMES}, load bigint").parquet(f"{root}/outcomes")
    newest = known.groupBy("operation_id").agg(
        F.max_by(F.struct("begin", "end", "steps", "last_step"), "load").alias("o")).select("operation_id", "o.*")
    latest = spark.read.schema("latest timestamp").parquet(f"{root}/clock").agg(F.max("latest")).scalar()
    outcome = F.when(F.col("end.event_kind") == "complete", "completed").when(
        F.col("end").isNotNull(), "failed").when(latest > F.col("begin.ts") + F.lit(timeout), "abandoned")
    return newest.select(
        "operation_id", "begin.operation_type", "begin.service", F.col("begin.ts").alias("started_at"),
        F.col("end.ts").alias("ended_at"), outcome.alias("outcome"), "steps", "last_step").where("outcome IS NOT NULL")


def start_operation_report(spark: SparkSession, logs_path: str, root: str, timeout: dt.timedelta = TIMEOUT,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bring the log files at ``logs_path`` that are new since the last run into
    the report under ``root``, then stop.

    The folder also holds the stream's progress.  A batch that is repeated after
    a failure overwrites its own files.  Use one ``timeout`` for all runs.  Lines
    without a time or an operation are left out.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession

        def write(df: DataFrame, name: str, *parts: str) -> None:
            df.write.mode("overwrite").partitionBy(*parts).parquet(f"{root}/{name}/load={batch_id}")

        def stored(name: str, schema: str) -> DataFrame:
            return session.read.schema(f"{schema}, load bigint").parquet(f"{root}/{name}")

        lines = batch.where(F.col("ts").isNotNull())
        write(lines.agg(F.max("ts").alias("latest")), "clock")
        write(first_starts(lines), "starts")
        write(lines.where(F.col("event_kind").isin(*LIFECYCLE) & F.col("correlation_id").isNotNull()).select(
            F.col("correlation_id").alias("operation_id"), "event_kind", "ts", "log_id", "step_name",
            F.to_date("ts").alias("day")), "events", "day")
        events = stored("events", f"{EVENTS}, day date")
        # Events later than the time-out change nothing, so their operations rest.
        touched = events.where(F.col("load") == batch_id).groupBy("operation_id").agg(F.min("ts").alias("earliest"))
        begins = stored("starts", f"operation_id string, begin {BEGIN}").join(touched, "operation_id").groupBy(
            "operation_id").agg(F.min("begin").alias("begin"), F.min("earliest").alias("earliest")).where(
            F.col("earliest") <= F.col("begin.ts") + F.lit(timeout)).drop("earliest")
        write(begins, "changed")
        begins = session.read.schema(f"operation_id string, begin {BEGIN}").parquet(f"{root}/changed/load={batch_id}")
        ran_on = F.sequence(F.to_date("begin.ts"), F.to_date(F.col("begin.ts") + F.lit(timeout)))
        days = [r.day for r in begins.select(F.explode(ran_on).alias("day")).distinct().collect()]
        write(fold_operations(events.where(F.col("day").isin(days)), begins, timeout), "outcomes")

    reader = spark.readStream.schema(spark.read.parquet(logs_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(logs_path).writeStream.foreachBatch(merge).option(
        "checkpointLocation", f"{root}/progress").trigger(availableNow=True).start()


def update_operation_report(spark: SparkSession, logs_path: str, root: str,
                            timeout: dt.timedelta = TIMEOUT) -> DataFrame:
    """Run ``start_operation_report`` to its end and return the whole report."""
    start_operation_report(spark, logs_path, root, timeout).awaitTermination()
    return read_operations(spark, root, timeout)
