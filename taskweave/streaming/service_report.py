"""A daily report per service that new log lines are merged into.

Every micro-batch is first folded to one row per service, day and call
duration, and these counts are stored.  The report of a day follows from its
stored counts alone, so old log lines are never read again, and a batch writes
only the days that it has lines for, late ones included.  Means and percentiles
are exact, as the counts keep every duration.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

COUNTS = "service string, duration_ms bigint, lines bigint, errors bigint, calls bigint, failed_calls bigint"
REPORT = ("service string, lines bigint, errors bigint, calls bigint, failed_calls bigint, "
          "avg_ms bigint, p50_ms bigint, p95_ms bigint, p99_ms bigint")
PERCENTILES = (50, 95, 99)


def count_lines(logs: DataFrame) -> DataFrame:
    """Counts of log lines by service, UTC day and, for API calls, duration.
    Lines without a time belong to no day and are left out."""
    call = F.coalesce(F.col("event_kind") == "call", F.lit(False))
    return logs.where(F.col("ts").isNotNull()).groupBy(
        "service", F.to_date("ts").alias("day"), F.when(call, F.col("duration_ms")).alias("duration_ms"),
    ).agg(
        F.count("*").alias("lines"),
        F.count_if(F.lower("level").isin("error", "fatal")).alias("errors"),
        F.count_if(call).alias("calls"),
        F.count_if(call & ~F.col("success")).alias("failed_calls"))


def daily_report(counts: DataFrame) -> DataFrame:
    """One row per service and day from the counts of ``count_lines``, which may
    hold several rows for the same service, day and duration."""
    totals = ("lines", "errors", "calls", "failed_calls")
    merged = counts.groupBy("service", "day", "duration_ms").agg(*[F.sum(c).alias(c) for c in totals])
    timed = F.when(F.col("duration_ms").isNotNull(), F.col("calls")).otherwise(0)
    same_day = Window.partitionBy("service", "day").orderBy(F.col("duration_ms").asc_nulls_last())
    merged = merged.withColumn("timed", timed).withColumn(
        "up_to", F.sum("timed").over(same_day.rowsBetween(Window.unboundedPreceding, 0))).withColumn(
        "all_timed", F.sum("timed").over(
            same_day.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))

    def percentile(n: int) -> Column:
        index = F.call_function("div", F.col("all_timed") * n, F.lit(100))
        return F.min(F.when(F.col("up_to") > index, F.col("duration_ms"))).alias(f"p{n}_ms")

    n = F.sum("timed")
    # Rounded half up, in whole numbers.
    mean = F.call_function("div", 2 * F.sum(F.col("duration_ms") * F.col("timed")) + n, F.nullif(2 * n, F.lit(0)))
    return merged.groupBy("service", "day").agg(
        *[F.sum(c).alias(c) for c in totals], mean.alias("avg_ms"), *[percentile(p) for p in PERCENTILES])


def read_report(spark: SparkSession, root: str) -> DataFrame:
    """The stored report under ``root``."""
    return spark.read.schema(f"{REPORT}, day date").parquet(f"{root}/daily")


def start_service_report(spark: SparkSession, logs_path: str, root: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Bring the log files at ``logs_path`` that are new since the last run into
    the report under ``root``, then stop.

    The folder also holds the stream's progress.  A batch that is repeated after
    a failure overwrites its own counts, so no line is counted twice.
    """
    def write(df: DataFrame, name: str, *parts: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).parquet(
            f"{root}/{name}")

    def merge(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        write(count_lines(batch).withColumn("load", F.lit(batch_id).cast("bigint")), "counts", "day", "load")
        counts = session.read.schema(f"{COUNTS}, day date, load bigint").parquet(f"{root}/counts")
        days = [r.day for r in counts.where(F.col("load") == batch_id).select("day").distinct().collect()]
        write(daily_report(counts.where(F.col("day").isin(days))), "daily", "day")

    reader = spark.readStream.schema(spark.read.parquet(logs_path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(logs_path).writeStream.foreachBatch(merge).option(
        "checkpointLocation", f"{root}/progress").trigger(availableNow=True).start()


def update_service_report(spark: SparkSession, logs_path: str, root: str) -> DataFrame:
    """Run ``start_service_report`` to its end and return the whole report."""
    start_service_report(spark, logs_path, root).awaitTermination()
    return read_report(spark, root)
