"""The backlog planner against a version that walks from block to block."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from taskweave.operators import backlog

AS_OF = dt.date(2025, 1, 15)
SCHEMA = ("id string, title string, page_id string, assignee string, status string, priority string, "
          "due_date date, focus_date date, focus_slot string")


def _tasks(n):
    """Made-up tasks, two thirds of them without an assignee."""
    pick, day = random.Random(5), lambda a, b: AS_OF + dt.timedelta(days=pick.randrange(a, b))
    return [(f"t{i:04d}", "x", None, pick.choice([None, "", " ", None, " Ann", "ann "]),
             pick.choice(["To Do", "On Hold", "In Progress", "Done", None]), pick.choice(["P1", "🟡 P2", "P3", "soon", None]),
             pick.choice([None, day(-9, 9)]), pick.choice([None, day(-9, 0), day(0, 300)]),
             pick.choice(["🎯 Deep Work Block 1", "Admin Block 1", "📋 Admin Block 2", "Morning Routine", None]))
            for i in range(n)]


def _walk(rows):
    live = [r for r in rows if r[4] not in (None, "Done")]

    def person(r):
        return (r[3] or "").strip().lower()

    def urgency(r):
        rank = next((i for i, p in enumerate(("P1", "P2", "P3")) if (r[5] or "").endswith(p)), 3)
        return rank, r[6] is None, r[6] or AS_OF, r[0]

    taken = {(person(r), r[7], (r[8] or "").split(" ", 1)[-1] if not (r[8] or "a")[0].isascii() else r[8])
             for r in live if r[7] and r[7] >= AS_OF}
    found = {}
    for row in sorted((r for r in live if r[7] is None or r[7] < AS_OF), key=urgency):
        place = 0
        while (spot := (person(row), AS_OF + dt.timedelta(days=place // 4), backlog.WORK_BLOCKS[place % 4])) in taken:
            place += 1
        taken.add(spot)
        found[row[0]] = spot[1:]
    return found


def test_tasks_take_the_free_blocks_in_order(spark, monkeypatch):
    rows = _tasks(900)
    monkeypatch.setattr(backlog, "STRETCH", 16)
    got = backlog.schedule_backlog(spark.createDataFrame(rows, SCHEMA), AS_OF).collect()
    assert len(got) > 300 and {r.id: (r.focus_date, r.focus_slot) for r in got} == _walk(rows)


def test_only_waiting_tasks_are_joined_with_the_schedule(spark):
    rows = _tasks(60)
    waiting = next(r for r in rows if r[4] == "To Do" and r[7] is None)
    # Two more rows with the id of a planned task, and one without id and status.
    rows += [(*waiting[:4], "Done", *waiting[5:]), (*waiting[:7], AS_OF, None), (None, "x", None, None, None, None, None, None, None)]
    tasks = spark.createDataFrame(rows, SCHEMA)
    plan = backlog.schedule_backlog(tasks, AS_OF)
    all_joined, some_joined = backlog.apply_schedule(tasks, plan), backlog.apply_schedule(tasks, plan, AS_OF)
    for want, got in zip(all_joined, some_joined):
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
    same_id = some_joined[0].where(F.col("id") == waiting[0]).select("focus_date", "focus_slot")
    assert same_id.count() == 3 and same_id.distinct().count() == 1
    assert some_joined[0].count() == len(rows)
    # The tasks that did not wait have a branch of their own, beside the join.
    assert "Union" in some_joined[0]._jdf.queryExecution().optimizedPlan().toString()


def test_nothing_to_plan(spark):
    assert backlog.schedule_backlog(spark.createDataFrame([], SCHEMA), AS_OF).count() == 0
