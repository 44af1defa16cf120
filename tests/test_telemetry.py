"""Telemetry jobs on small service logs built by the tests."""

from __future__ import annotations

import datetime as dt

from taskweave.operators import telemetry

LOG_SCHEMA = (
    "log_id bigint, ts timestamp, level string, service string, environment string, "
    "message string, correlation_id string, event_kind string, operation_type string, "
    "step_name string, endpoint string, duration_ms bigint, success boolean, "
    "context map<string,string>"
)
T0 = dt.datetime(2025, 1, 14, tzinfo=dt.timezone.utc)


def _log(log_id, seconds, level="info", service="svc", kind=None, cid=None, op=None,
         step=None, duration=None, context=None, message="m"):
    return (log_id, T0 + dt.timedelta(seconds=seconds), level, service, "production", message,
            cid, kind, op, step, None, duration, True, context)


def test_latency_percentiles_use_index_rule(spark):
    rows = [_log(i, i, kind="call", duration=i) for i in range(1, 101)]
    # An older call that falls outside the last 100, and another service.
    rows.append(_log(1000, -5, kind="call", duration=99999))
    rows.append(_log(1001, 3, service="other", kind="call", duration=7))
    out = {r["service"]: r for r in telemetry.latency_stats(
        spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    svc = out["svc"]
    assert (svc["count"], svc["min"], svc["max"], svc["avg"]) == (100, 1, 100, 51)
    assert (svc["p50"], svc["p95"], svc["p99"]) == (51, 96, 100)
    assert out["other"]["p99"] == 7


def _trend(spark, durations):
    rows = [_log(i, i, kind="call", duration=d) for i, d in enumerate(durations)]
    return telemetry.metric_trend(spark.createDataFrame(rows, LOG_SCHEMA)).first()


def test_metric_trend_thresholds(spark):
    assert _trend(spark, [100] * 10 + [110] * 10)["trend"] == "stable"
    up = _trend(spark, [100] * 10 + [111] * 10)
    assert (up["trend"], up["recent_avg"], up["prior_avg"], up["latest"]) == (
        "increasing", 111, 100, 111)
    assert _trend(spark, [100] * 10 + [89] * 10)["trend"] == "decreasing"
    assert _trend(spark, [5] * 10)["trend"] == "stable"
    assert _trend(spark, [0] * 10 + [3] * 10)["trend"] == "increasing"


def _runs(service, total_errors, runs=10, spacing=20):
    """``runs`` recent run lines of ``service`` holding ``total_errors``."""
    return [_log(1000 + sum(map(ord, service)) * 100 + i, -spacing * i, service=service, kind="run",
                 context={"created": "5", "updated": "4", "skipped": "1",
                          "errors": "1" if i < total_errors else "0"})
            for i in range(runs)]


def test_service_health_statuses(spark):
    rows = (_runs("healthy", 1) + _runs("warning", 3) + _runs("critical", 4)
            + _runs("stale", 0, runs=1) + [_log(1, -3600, service="idle")])
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    now = T0 + dt.timedelta(seconds=30)
    out = {r["service"]: r for r in telemetry.service_health(logs, now).collect()}
    assert out["healthy"]["status"] == "healthy" and out["healthy"]["error_rate"] == 0.1
    assert out["warning"]["status"] == "warning" and out["warning"]["error_rate"] == 0.3
    assert out["critical"]["status"] == "critical" and out["critical"]["errors"] == 4
    assert out["healthy"]["last_run_age"] == "30s" and out["healthy"]["runs"] == 10
    assert out["idle"]["last_run_age"] == "never" and out["idle"]["status"] == "healthy"
    late = telemetry.service_health(logs, T0 + dt.timedelta(minutes=10)).where(
        "service = 'stale'").first()
    assert late["status"] == "degraded" and late["last_run_age"] == "10m 0s"


def test_format_duration(spark):
    cases = {0: "0s", 4_000: "4s", 184_000: "3m 4s", 7_380_000: "2h 3m",
             93_780_000: "1d 2h 3m"}
    df = spark.createDataFrame([(k,) for k in cases], "ms bigint")
    got = {r[0]: r[1] for r in df.select("ms", telemetry.format_duration(df["ms"])).collect()}
    assert got == cases


def test_alert_feed_levels(spark):
    rows = [
        _log(1, 0, level="warn", message="disk"), _log(2, 1, level="error", cid="op-1"),
        _log(3, 2, level="info"), _log(4, 3, level="FATAL"), _log(5, 4, level="trace"),
        _log(6, 5, level="Warn"),
    ]
    out = {r["log_id"]: r for r in telemetry.alert_feed(
        spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert sorted(out) == [1, 2, 4, 6]
    assert out[1]["priority"] == "🟡 P2" and out[2]["priority"] == "🔴 P1"
    assert out[4]["priority"] == "🔴 P1" and out[1]["correlation_id"] == "N/A"
    assert out[2]["correlation_id"] == "op-1" and out[1]["status"] == "Open"
    assert out[1]["title"] == "⚠️ WARN: disk"
    errors_only = telemetry.alert_feed(spark.createDataFrame(rows, LOG_SCHEMA), "error")
    assert sorted(r["log_id"] for r in errors_only.collect()) == [2, 4]


def test_operation_spans_and_active(spark):
    rows = [
        _log(1, 0, kind="start", cid="a", op="sync_run", context={"k": "v"}),
        _log(2, 1, kind="step", cid="a", step="fetch"),
        _log(3, 3, kind="step", cid="a", step="merge"),
        _log(4, 5, kind="complete", cid="a"),
        _log(5, 6, kind="fail", cid="a"),              # a second end: ignored
        _log(6, 7, kind="step", cid="a", step="late"),  # after the end: ignored
        _log(7, 0, kind="step", cid="ghost", step="x"),  # never started
        _log(8, 2, kind="complete", cid="ghost"),
        _log(9, 10, kind="start", cid="b", op="bulk_batch"),
        _log(10, 11, kind="step", cid="b", step="load"),
        _log(11, 20, kind="start", cid="c", op=None),
        _log(12, 25, kind="fail", cid="c"),
    ]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    spans = {r["operation_id"]: r for r in telemetry.operation_spans(logs).collect()}
    assert sorted(spans) == ["a", "c"]
    a = spans["a"]
    assert (a["duration_ms"], a["total_steps"], a["result_status"]) == (5000, 2, "completed")
    assert [(s["step_name"], s["offset_ms"]) for s in a["steps"]] == [("fetch", 1000),
                                                                      ("merge", 3000)]
    assert spans["c"]["result_status"] == "failed" and spans["c"]["steps"] == []
    active = telemetry.active_operations(logs, T0 + dt.timedelta(seconds=30)).collect()
    assert [(r["operation_id"], r["steps_completed"], r["duration_ms"]) for r in active] == [
        ("b", 1, 20000)]
    log_rows = {r["operation_id"]: r for r in telemetry.ops_log(
        telemetry.operation_spans(logs)).collect()}
    assert log_rows["c"]["operation"] == "operation" and log_rows["a"]["entity_type"] == "system"


def test_run_summary(spark):
    rows = [
        _log(1, 0, kind="run", context={"created": "3", "updated": "1", "skipped": "1",
                                        "errors": "0"}),
        _log(2, 1, kind="run", context={"created": "1", "errors": "4"}),
        _log(3, 2, kind="run", context={}),
        _log(4, 3, kind="run", context={"created": "7", "skipped": "1", "errors": "1"}),
    ]
    out = {r["log_id"]: r for r in telemetry.run_summary(
        spark.createDataFrame(rows, LOG_SCHEMA)).collect()}
    assert (out[1]["pages_processed"], out[1]["success_rate"], out[1]["alert"]) == (5, 100, "none")
    assert (out[2]["success_rate"], out[2]["alert"]) == (20, "escalated")
    assert (out[3]["pages_processed"], out[3]["success_rate"]) == (0, None)
    assert (out[4]["alert"], out[4]["success_rate"]) == ("raised", 89)
