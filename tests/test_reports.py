"""Report columns and filters on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from taskweave import jobs
from taskweave.operators.common import half_up_percent

DAY = dt.date(2025, 1, 15)
TASKS = ("id string, title string, domain_id string, venture_id string, project_id string, milestone_id string, "
         "priority string, status string, due_date date, focus_date date, focus_slot string, assignee string, "
         "page_id string, external_hash string, area string, completed_at timestamp, created_at timestamp, "
         "updated_at timestamp")


@pytest.mark.parametrize("above, below, expected", [
    ("10050.01", "30000.03", 33), ("29", "200", 15), ("149", "200", 75), ("1", "200", 1), ("-1", "200", -1),
    ("-2000", "2000", -100), ("1", "-200", -1), ("0", "7", 0), ("1", "0", None)])
def test_percentages_are_rounded_once(spark, above, below, expected):
    row = spark.range(1).select(half_up_percent(
        F.lit(Decimal(above)), F.lit(Decimal(below))).alias("p")).first()
    assert row["p"] == expected


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Tasks around one day under one domain, venture and project."""
    folder = str(tmp_path_factory.mktemp("tables"))

    def task(name, status="To Do", due=None, focus=None, slot=None, domain="d", priority="P2"):
        days = [None if d is None else DAY + dt.timedelta(days=d) for d in (due, focus)]
        return (name, name, domain, "v", "p", None, priority, status, *days, slot, *[None] * 7)

    rows = [task("today", focus=0, slot="Morning"), task("done", "Done", focus=0), task("none", None, focus=0),
            task("week", focus=7, domain="gone"), task("later", focus=8), task("hold", "On Hold", focus=1),
            task("over", due=-1), task("due", due=0), task("soon", due=7), task("far", due=8), task("open")]
    frames = {
        "tasks": spark.createDataFrame(rows, TASKS),
        "domains": spark.createDataFrame([("d", "work", "work")], "id string, slug string, name string"),
        "ventures": spark.createDataFrame([("v", "acme", "Acme", "d")],
                                          "id string, slug string, name string, primary_domain_id string"),
        "projects": spark.createDataFrame([("p", "Site", "v")], "id string, name string, venture_id string"),
        "milestones": spark.createDataFrame([("m", "Beta")], "id string, name string"),
    }
    for name, frame in frames.items():
        frame.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_focus_today_takes_open_tasks_of_the_day(spark, tables):
    got = {r["id"]: (r["domain"], r["venture"], r["project"], r["milestone"], r["category"])
           for r in jobs.focus_today(spark, tables).collect()}
    named = ("work", "Acme", "Site", None, "business")
    assert got == {"today": named, "none": named}


def test_daily_schedule_covers_eight_days(spark, tables):
    got = {r["id"]: r["domain"] for r in jobs.daily_schedule(spark, tables).collect()}
    assert got == {"today": "work", "week": None, "hold": "work"}


def test_needs_scheduling_by_urgency(spark, tables):
    got = {r["id"]: r["urgency"] for r in jobs.needs_scheduling(spark, tables).collect()}
    assert got == {"over": "overdue", "due": "today", "soon": "this_week", "far": "future", "open": "future"}


def test_needs_time_blocking_wants_a_day_without_slot(spark, tables):
    got = {r["id"] for r in jobs.needs_time_blocking(spark, tables).collect()}
    assert got == {"done", "week", "later", "hold"}
