"""Append-only log tables: the alert table and the operations log.

A log table is a Parquet folder partitioned by day.  Appends are keyed:
rows whose key is already in the table are not written again, so a job
re-run after a failure, or run twice over overlapping input, adds every
row once.  The duplicate check is a join on (day, key) that reads only the
day partitions spanned by the new rows; Spark prunes the rest from the
scan, so the cost follows the batch, not the history.

New rows are first written under the session's shared checkpoint folder,
which computes their plan once and keeps it safe from a lost executor
between the check and the append.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.session import materialize

ALERT_DAY = "alert_date"
OPS_LOG_DAY = "log_date"


def _existing(df: DataFrame, path: str) -> DataFrame | None:
    try:
        return df.sparkSession.read.parquet(path)
    except AnalysisException:
        return None


def append_log(rows: DataFrame, path: str, key: str, day_column: str,
               time_column: str) -> DataFrame:
    """Append ``rows`` to the log table at ``path``, partitioned by
    ``day_column`` (the UTC date of ``time_column``), skipping rows whose
    (day, ``key``) is already present.  Returns the rows appended, read
    back from their staged copy."""
    staged = materialize(rows.withColumn(day_column, F.to_date(F.col(time_column))))
    table = _existing(staged, path)
    fresh = staged
    if table is not None:
        span = staged.agg(F.min(day_column).alias("lo"), F.max(day_column).alias("hi")).first()
        if span["lo"] is None:
            return staged
        seen = table.where(F.col(day_column).between(span["lo"], span["hi"])).select(
            day_column, key)
        fresh = materialize(staged.join(seen, [day_column, key], "left_anti"))
    fresh.write.mode("append").partitionBy(day_column).parquet(path)
    return fresh


def append_alerts(alerts: DataFrame, path: str) -> DataFrame:
    """Append alerts (one per log line, keyed by ``log_id``) to the alert
    table, partitioned by the day of the line."""
    return append_log(alerts, path, "log_id", ALERT_DAY, "ts")


def append_ops_log(entries: DataFrame, path: str) -> DataFrame:
    """Append operations-log rows (one per finished operation, keyed by
    ``operation_id``) to the ops log, partitioned by the day the operation
    ended."""
    return append_log(entries, path, "operation_id", OPS_LOG_DAY, "created_at")
