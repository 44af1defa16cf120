"""Writing results: keyed appends to day-partitioned logs, and maintenance
jobs that commit their tables to the store."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from taskweave.operators import telemetry
from taskweave.plans.sync import HierarchyState, sync_batch
from taskweave.sources import sinks
from taskweave.sources.catalog import Catalog

from tests.test_merge import DOMAINS, NOW, PROJECTS, VENTURES

TASKS_SMALL = "id string, domain_id string, venture_id string"
AREA_MAP = "legacy_area_key string, domain_id string, venture_id string, created_at timestamp"


def _days(path: str, column: str) -> set[str]:
    return {d.split("=", 1)[1] for d in os.listdir(path) if d.startswith(f"{column}=")}


def test_alert_append_is_keyed_and_partitioned_by_day(spark, small_dir, scratch):
    logs = Catalog(spark, small_dir).service_logs
    alerts = telemetry.alert_feed(logs)
    path = f"{scratch}/alerts"
    first = sinks.append_alerts(alerts, path)
    expected = alerts.count()
    assert first.count() == expected
    again = sinks.append_alerts(alerts, path)
    assert again.count() == 0
    table = spark.read.parquet(path)
    assert table.count() == expected
    assert table.select("log_id").distinct().count() == expected
    days = {r[0].isoformat() for r in alerts.select(F.to_date("ts")).distinct().collect()}
    assert _days(path, sinks.ALERT_DAY) == days


def test_ops_log_append_adds_only_new_operations(spark, small_dir, scratch):
    logs = Catalog(spark, small_dir).service_logs
    entries = telemetry.ops_log(telemetry.operation_spans(logs))
    path = f"{scratch}/ops_log"
    early = entries.where(F.col("created_at") < F.lit("2024-12-01").cast("timestamp"))
    sinks.append_ops_log(early, path)
    added = sinks.append_ops_log(entries, path)
    total = entries.count()
    assert added.count() == total - early.count()
    table = spark.read.parquet(path)
    assert table.count() == total
    assert table.select("operation_id").distinct().count() == total
    assert _days(path, sinks.OPS_LOG_DAY)


def _purge_tables(spark, task_domain: str | None):
    t = NOW - dt.timedelta(days=30)
    domains = spark.createDataFrame(
        [("d-work", "work", "Work", None, True, t, t),
         ("d-rel", "relationships", "Relationships", None, True, t, t)], DOMAINS)
    ventures = spark.createDataFrame(
        [("v-acme", "acme", "Acme", None, "d-work", True, t, t),
         ("v-club", "club", "Club", None, "d-rel", True, t, t)], VENTURES)
    projects = spark.createDataFrame(
        [("p1", "Meetups", None, "v-club", "d-work", None, "Active", "P2", None, None, None,
          None, None, t, t)], PROJECTS)
    area_map = spark.createDataFrame([("friends", "d-rel", "v-club", t)], AREA_MAP)
    tasks = spark.createDataFrame([("t1", task_domain, None)], TASKS_SMALL)
    return {"domains": domains, "ventures": ventures, "projects": projects,
            "area_map": area_map, "tasks": tasks}
