"""Archiving and merging of projects, and the stored service report."""

from __future__ import annotations

import collections
import datetime as dt
import random

from pyspark.sql import functions as F

from taskweave.plans import archive
from taskweave.streaming import service_report

UTC = dt.timezone.utc
TABLES = ("projects", "task_links", *archive.OWNED)


def test_rows_without_a_project_are_spread_over_tasks(spark):
    rows = spark.range(4000).select(F.concat(F.lit("t"), "id").alias("id"), F.when(F.col("id") < 100, F.concat(
        F.lit("p"), "id")).alias("project_id"))
    done = spark.createDataFrame([("p1",), ("p2",), (None,)], "project_id string")
    live = archive._join(rows, done.hint("merge"), "project_id", "left_anti")
    assert live.columns == rows.columns and live.count() == 3998
    # Small partitions are left apart, to see where rows go.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in live.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 3000


def test_repeated_projects_and_milestones_are_merged(spark, scratch):
    day = [dt.datetime(2024, 1, d, tzinfo=UTC) for d in range(1, 5)]
    tables = {
        "projects": spark.createDataFrame(
            [("p1", "v", "Site ", day[1]), ("p2", "v", "site", day[0]), ("p3", "w", "site", day[0]),
             ("p4", None, "site", day[0]), ("p5", "v", None, day[0]), ("p6", "v", " SITE", None)],
            "id string, venture_id string, name string, created_at timestamp"),
        # m1 and m2 only share a project once p1 has been merged into p2.
        "milestones": spark.createDataFrame(
            [("m1", "p1", "beta", day[0]), ("m2", "p2", "Beta", day[0]), ("m3", "p3", "beta", day[0]),
             ("m4", "gone", "x", day[1]), ("m5", "gone", "X", day[0])],
            "id string, project_id string, name string, created_at timestamp"),
        "tasks": spark.createDataFrame(
            [("t1", "p1", "m1"), ("t2", "p2", "m2"), ("t3", "p1", "m2"), ("t4", None, None)],
            "id string, project_id string, milestone_id string"),
        "finance_entries": spark.createDataFrame([("f1", "p6"), ("f2", "p3")], "id string, project_id string"),
    }
    report, new = archive.merge_duplicates(tables)
    assert sorted(map(tuple, report.collect())) == [
        ("milestones", "m2", "m1", 2), ("milestones", "m4", "m5", 0),
        ("projects", "p1", "p2", 2), ("projects", "p6", "p2", 0)]
    assert sorted(map(tuple, new["tasks"].where("project_id IS NOT NULL").collect())) == [
        ("t1", "p2", "m1"), ("t2", "p2", "m1"), ("t3", "p2", "m1")]
    assert sorted(map(tuple, new["finance_entries"].collect())) == [("f1", "p2"), ("f2", "p3")]
    assert {r.id for r in new["projects"].collect()} == {"p2", "p3", "p4", "p5"}
    assert archive.merge_duplicates(new)[0].isEmpty()


def test_service_report_takes_in_late_lines(spark, scratch):
    """Made-up log lines that arrive in three loads, some of them days late."""
    pick = random.Random(2)
    rows = [(dt.datetime(2024, 1, pick.randrange(1, 6), pick.randrange(24), tzinfo=UTC), pick.choice(["a", "b", None]),
             pick.choice(["info", "ERROR", None]), pick.choice(["call", "call", "step", None]),
             pick.choice([None, *range(1, 40)]), pick.choice([True, False, None])) for _ in range(600)]
    rows.append((None, "a", "error", "call", 5, True))
    schema = "ts timestamp, service string, level string, event_kind string, duration_ms bigint, success boolean"
    for part in range(3):
        spark.createDataFrame(rows[part::3], schema).write.mode("append").parquet(f"{scratch}/logs")
        got = service_report.update_service_report(spark, f"{scratch}/logs", f"{scratch}/report")
    got = got.select("service", "day", "lines", "errors", "calls", "failed_calls", "avg_ms", "p50_ms", "p95_ms", "p99_ms")
    groups = collections.defaultdict(list)
    for row in rows[:-1]:
        groups[row[1], row[0].date()].append(row)
    want = set()
    for key, lines in groups.items():
        calls = [r for r in lines if r[3] == "call"]
        ms = sorted(r[4] for r in calls if r[4] is not None)
        want.add((*key, len(lines), sum(r[2] == "ERROR" for r in lines), len(calls), sum(r[5] is False for r in calls),
                  (2 * sum(ms) + len(ms)) // (2 * len(ms)) if ms else None,
                  *[ms[len(ms) * p // 100] if ms else None for p in (50, 95, 99)]))
    assert {tuple(r) for r in got.collect()} == want and got.count() == len(want)
