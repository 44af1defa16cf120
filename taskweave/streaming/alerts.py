"""The alert feed over service logs read as a stream.

The feed is stateless (a filter and a projection), so it runs unchanged on
a streaming DataFrame.  Alerts are appended to a Parquet folder by the file
sink, whose commit log in the checkpoint makes each micro-batch land
exactly once: a restart from the same checkpoint resumes after the last
committed batch and never alerts a line twice.  Arrival order and batch
boundaries do not matter because each line is judged on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from taskweave.operators.telemetry import alert_feed

ALERT_COLUMNS = ("log_id", "ts", "service", "level", "priority", "status", "correlation_id",
                 "title")


def start_alert_stream(spark: SparkSession, logs_path: str, sink_path: str,
                       checkpoint_path: str, min_level: str = "warn",
                       available_now: bool = True, max_files_per_trigger: int | None = None,
                       processing_time: str | None = None) -> StreamingQuery:
    """Start the alert stream from Parquet log files at ``logs_path``.

    ``available_now`` processes what has landed and stops (a scheduled
    run); otherwise ``processing_time`` sets the trigger of a continuous
    run.  The log schema is taken from the files once, never inferred per
    batch.
    """
    schema = spark.read.parquet(logs_path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    logs = reader.parquet(logs_path)
    alerts = alert_feed(logs, min_level).select(*ALERT_COLUMNS)
    writer = (alerts.writeStream.format("parquet").outputMode("append")
              .option("path", sink_path).option("checkpointLocation", checkpoint_path))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_alert_stream(spark: SparkSession, logs_path: str, sink_path: str,
                     checkpoint_path: str, min_level: str = "warn") -> DataFrame:
    """Process every log line that has landed, then return all alerts in
    the sink (this run's and earlier runs')."""
    query = start_alert_stream(spark, logs_path, sink_path, checkpoint_path, min_level)
    query.awaitTermination()
    return spark.read.parquet(sink_path)
