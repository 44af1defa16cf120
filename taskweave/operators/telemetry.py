"""Service telemetry from the structured service log.

The log holds API calls (``event_kind = 'call'``), operation lifecycle
events (start / step / complete / fail sharing a correlation id), sync-run
summaries (``run``, counters in ``context``) and plain lines.

Per-service "last N" statistics use ``row_number() <= N`` over a window;
Spark plans that filter as a map-side group limit before the shuffle, so
each map task forwards at most N rows per service and a service holding a
third of the log does not end up whole in one task.  Operation folding
groups by correlation id, whose groups are small.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.functions.vocab import LOG_LEVELS
from taskweave.operators.common import as_timestamp, half_up_percent, js_round

NOW = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
LIFECYCLE = ("start", "step", "complete", "fail")
RUN_COUNTERS = ("created", "updated", "skipped", "errors")


def millis_between(start: Column, end: Column) -> Column:
    """Whole milliseconds from ``start`` to ``end`` (epoch milliseconds of
    each, as a millisecond clock reads them)."""
    return F.unix_millis(end) - F.unix_millis(start)


# ------------------------------------------------------------------ alerts

ALERT_PRIORITY = {"warn": "🟡 P2", "error": "🔴 P1", "fatal": "🔴 P1"}
ALERT_ICON = {"warn": "⚠️", "error": "🚨", "fatal": "💥"}
DEFAULT_ICON = "ℹ️"


def alert_feed(logs: DataFrame, min_level: str = "warn") -> DataFrame:
    """Open alerts for log lines at or above ``min_level``.

    Levels compare on their lower-cased name (debug < info < warn < error
    < fatal); unknown levels never pass and fatal always does.  Warn gives
    a P2 alert, error and fatal P1.  Stateless, so it runs unchanged on a
    stream.
    """
    level = F.lower(F.col("level"))
    rank = F.coalesce(*[F.when(level == name, F.lit(i)) for i, name in enumerate(LOG_LEVELS)])
    threshold = LOG_LEVELS.index(min_level.lower())
    passes = (rank >= threshold) | (level == "fatal")
    priority = F.coalesce(*[F.when(level == k, F.lit(v)) for k, v in ALERT_PRIORITY.items()])
    icon = F.coalesce(*[F.when(level == k, F.lit(v)) for k, v in ALERT_ICON.items()],
                      F.lit(DEFAULT_ICON))
    return logs.where(F.coalesce(passes, F.lit(False))).select(
        "log_id", "ts", "service", level.alias("level"),
        priority.alias("priority"),
        F.lit("Open").alias("status"),
        F.coalesce(F.col("correlation_id"), F.lit("N/A")).alias("correlation_id"),
        F.concat_ws("", icon, F.lit(" "), F.upper("level"), F.lit(": "), F.col("message"))
        .alias("title"),
    )


# -------------------------------------------------------------- sync runs

def _counter(name: str) -> Column:
    raw = F.try_element_at(F.col("context"), F.lit(name))
    return F.coalesce(raw.try_cast("bigint"), F.lit(0).cast("bigint"))


def run_summary(logs: DataFrame) -> DataFrame:
    """Per sync-run summary line: counts, success rate and alert level."""
    runs = logs.where(F.col("event_kind") == "run").select(
        "log_id", "service", "ts", *[_counter(c).alias(c) for c in RUN_COUNTERS])
    pages = F.col("created") + F.col("updated") + F.col("skipped") + F.col("errors")
    written = F.col("created") + F.col("updated")
    rate = F.when(
        pages > 0,
        half_up_percent(written + F.col("skipped"), pages),
    )
    alert = (
        F.when(F.col("errors") == 0, F.lit("none"))
        .when(F.col("errors") * 5 > pages, F.lit("escalated"))
        .otherwise(F.lit("raised"))
    )
    return runs.select(
        "log_id", "service", "ts", pages.alias("pages_processed"), written.alias("tasks_written"),
        F.col("skipped").alias("pages_skipped"), F.col("errors").alias("errors_count"),
        rate.alias("success_rate"), alert.alias("alert"),
    )


def format_duration(ms: Column) -> Column:
    """A length of time in words such as ``1d 2h 3m`` or ``4s``: every unit
    from the largest that fits down to minutes, and seconds below an hour."""
    total = F.floor(ms / 1000)
    units = {"d": (86400, None), "h": (3600, 24), "m": (60, 60)}
    shown = [
        F.when(total >= size, F.concat(F.floor(total / size) % (wrap or 2 ** 40), F.lit(unit)))
        for unit, (size, wrap) in units.items()
    ]
    return F.concat_ws(" ", *shown, F.when(total < 3600, F.concat(total % 60, F.lit("s"))))


def service_health(logs: DataFrame, now: dt.datetime | str = NOW) -> DataFrame:
    """Per service: run totals, error rate, age of the last run and a status
    (critical > 0.3 error rate; degraded when the last run is older than
    five minutes; warning > 0.1; else healthy)."""
    is_run = F.col("event_kind") == "run"

    def run_sum(counter: str) -> Column:
        return F.sum(F.when(is_run, _counter(counter)))

    per_service = logs.groupBy("service").agg(
        F.count_if(is_run).alias("runs"),
        *[F.coalesce(run_sum(c), F.lit(0).cast("bigint")).alias(c) for c in RUN_COUNTERS],
        F.max(F.when(is_run, F.col("ts"))).alias("last_run"),
    )
    rate = F.col("errors") / F.greatest(F.col("runs"), F.lit(1))
    age_ms = millis_between(F.col("last_run"), as_timestamp(now))
    status = (
        F.when(rate > 0.3, F.lit("critical"))
        .when(F.col("last_run").isNotNull() & (age_ms > 300000), F.lit("degraded"))
        .when(rate > 0.1, F.lit("warning"))
        .otherwise(F.lit("healthy"))
    )
    return per_service.select(
        "service", "runs", *RUN_COUNTERS,
        (js_round(rate * 100) / 100).cast("double").alias("error_rate"),
        F.when(F.col("last_run").isNull(), F.lit("never")).otherwise(format_duration(age_ms))
        .alias("last_run_age"),
        status.alias("status"),
    )


def counts_by_type(df: DataFrame, column: str) -> DataFrame:
    """Row count per value of ``column`` (NULL included) plus one grand-total
    row, in a single rollup."""
    return df.rollup(column).agg(
        F.count(F.lit(1)).alias("row_count"), F.grouping(column).alias("g")
    ).select(
        F.col(column).cast("string").alias("value"),
        (F.col("g") == 1).alias("is_total"),
        "row_count",
    )


# ------------------------------------------------------------- API calls

def _calls(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("event_kind") == "call").select(
        "service", "ts", "log_id", "duration_ms")


def _last_n(calls: DataFrame, n: int) -> DataFrame:
    newest_first = Window.partitionBy("service").orderBy(F.desc("ts"), F.desc("log_id"))
    return calls.withColumn("recency", F.row_number().over(newest_first)).where(
        F.col("recency") <= n)


def latency_stats(logs: DataFrame, last_n: int = 100,
                  percentiles: tuple[int, ...] = (50, 95, 99)) -> DataFrame:
    """Per service, over its last ``last_n`` calls (failures included):
    count, min, max and mean (rounded half up) of their durations, and
    percentiles taken as the sorted duration at zero-based index
    floor(n * p / 100), n being the number of durations.  Calls without a
    duration take part in choosing the last ``last_n`` but have no value."""
    recent = _last_n(_calls(logs), last_n)
    per_service = recent.groupBy("service").agg(
        F.count("duration_ms").alias("count"),
        F.min("duration_ms").alias("min"),
        F.max("duration_ms").alias("max"),
        F.avg("duration_ms").alias("mean"),
        F.sort_array(F.collect_list("duration_ms")).alias("sorted"),
    )
    n = F.size("sorted")
    pcts = [
        F.get("sorted", F.floor(n * p / 100).cast("int")).alias(f"p{p}") for p in percentiles
    ]
    return per_service.select("service", "count", "min", "max",
                              js_round(F.col("mean")).alias("avg"), *pcts)


def metric_trend(logs: DataFrame, window: int = 10) -> DataFrame:
    """Per service: latest call duration, the rounded mean of the last
    ``window`` samples and of up to ``window`` before them, and a trend
    (change above 10% increasing, below -10% decreasing, else stable; with
    ``window`` samples or fewer, stable)."""
    calls = _calls(logs)
    totals = calls.groupBy("service").agg(F.count(F.lit(1)).alias("samples"))
    recent = _last_n(calls, 2 * window)
    per_service = recent.groupBy("service").agg(
        F.max_by("duration_ms", F.struct(F.col("ts"), F.col("log_id"))).alias("latest"),
        F.avg(F.when(F.col("recency") <= window, F.col("duration_ms"))).alias("recent_mean"),
        F.avg(F.when(F.col("recency") > window, F.col("duration_ms"))).alias("prior_mean"),
    ).join(totals, "service")
    r, p = js_round(F.col("recent_mean")), js_round(F.col("prior_mean"))
    # Compared as exact integers: change > 10% <=> 10 * (r - p) > p for p > 0.
    trend = (
        F.when(F.col("samples") <= window, F.lit("stable"))
        .when(p.isNull(), F.lit("stable"))
        .when(p == 0, F.when(r > 0, F.lit("increasing")).when(r < 0, F.lit("decreasing"))
              .otherwise(F.lit("stable")))
        .when((r - p) * 10 > p, F.lit("increasing"))
        .when((r - p) * 10 < -p, F.lit("decreasing"))
        .otherwise(F.lit("stable"))
    )
    return per_service.select("service", F.col("latest").cast("bigint").alias("latest"),
                              r.alias("recent_avg"), p.alias("prior_avg"), trend.alias("trend"))


# ------------------------------------------------------------- operations

def _lifecycle(logs: DataFrame) -> DataFrame:
    return logs.where(
        F.col("event_kind").isin(*LIFECYCLE) & F.col("correlation_id").isNotNull()
    ).select(
        F.col("correlation_id").alias("operation_id"), "event_kind", "ts", "log_id",
        "operation_type", "service", "step_name", "context",
    )


def _placed(events: DataFrame) -> DataFrame:
    """Events of operations that were started, each with its own place in time
    (``at``) and those of the operation's first start and of the first end
    after it (``begin``, ``end``).  Both windows share one shuffle."""
    operation, kind = Window.partitionBy("operation_id"), F.col("event_kind")
    placed = events.withColumn("at", F.struct("ts", "log_id")).withColumn(
        "begin", F.min(F.when(kind == "start", F.col("at"))).over(operation))
    ends = kind.isin("complete", "fail") & (F.col("at") > F.col("begin"))
    return placed.where(F.col("begin").isNotNull()).withColumn(
        "end", F.min(F.when(ends, F.col("at"))).over(operation))


def _value_at(place: str, column: str) -> Column:
    """The column's value at the operation's begin or end."""
    return F.first(F.when(F.col("at") == F.col(place), F.col(column)), ignorenulls=True)


def operation_spans(logs: DataFrame) -> DataFrame:
    """One row per finished operation: type, service, start, duration,
    result and its steps (name, offset from the start) in order.

    An operation exists from its first start and ends at its first complete
    or fail after it; events of operations never started, and events after
    the end, are ignored.
    """
    step = F.when(
        (F.col("event_kind") == "step") & (F.col("at") > F.col("begin")) & (F.col("at") < F.col("end")),
        F.struct("ts", "log_id", "step_name",
                 millis_between(F.col("begin.ts"), F.col("ts")).alias("offset_ms")))
    spans = _placed(_lifecycle(logs)).where(F.col("end").isNotNull()).groupBy("operation_id").agg(
        _value_at("begin", "operation_type").alias("operation_type"),
        _value_at("begin", "service").alias("service"),
        _value_at("begin", "context").alias("start_context"),
        _value_at("end", "event_kind").alias("end_kind"),
        F.min("begin.ts").alias("start_ts"), F.min("end.ts").alias("end_ts"),
        F.sort_array(F.collect_list(step)).alias("ordered"))
    step_list = F.coalesce(
        F.transform("ordered", lambda s: F.struct(s["step_name"].alias("step_name"),
                                                  s["offset_ms"].alias("offset_ms"))),
        F.array().cast("array<struct<step_name:string,offset_ms:bigint>>"),
    )
    return spans.select(
        "operation_id", "operation_type", "service",
        F.col("start_ts").alias("started_at"),
        millis_between(F.col("start_ts"), F.col("end_ts")).alias("duration_ms"),
        F.size(step_list).cast("int").alias("total_steps"),
        F.when(F.col("end_kind") == "complete", F.lit("completed")).otherwise(F.lit("failed"))
        .alias("result_status"),
        step_list.alias("steps"),
        F.col("end_ts").alias("ended_at"),
        "start_context",
    )


def active_operations(logs: DataFrame, now: dt.datetime | str = NOW) -> DataFrame:
    """Operations started and not ended by ``now``: time so far, steps
    completed after the start, and the start's context."""
    events = _placed(_lifecycle(logs).where(F.col("ts") <= as_timestamp(now)))
    after = (F.col("event_kind") == "step") & (F.col("at") > F.col("begin"))
    return events.where(F.col("end").isNull()).groupBy("operation_id").agg(
        _value_at("begin", "operation_type").alias("operation_type"),
        millis_between(F.min("begin.ts"), as_timestamp(now)).alias("duration_ms"),
        F.count_if(after).alias("steps_completed"),
        _value_at("begin", "context").alias("context"),
    )


def ops_log(spans: DataFrame) -> DataFrame:
    """Operations-log rows for finished operations: operation and title fall
    back to ``operation``; entity_type is ``system``; metadata is JSON of
    duration, status, ordered steps and the start context."""
    operation = F.coalesce(F.col("operation_type"), F.lit("operation"))
    metadata = F.to_json(F.struct(
        F.col("duration_ms").alias("duration_ms"),
        F.col("result_status").alias("status"),
        F.col("total_steps").alias("total_steps"),
        F.col("steps").alias("steps"),
        F.col("start_context").alias("context"),
    ))
    return spans.select(
        "operation_id", operation.alias("operation"), operation.alias("title"),
        F.lit("system").alias("entity_type"), F.col("ended_at").alias("created_at"),
        metadata.alias("metadata"),
    )
