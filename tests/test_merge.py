"""Bulk ingestion and the sync pass on small hierarchies built by the tests."""

from __future__ import annotations

import datetime as dt

from taskweave.operators import resolve
from taskweave.plans.sync import HierarchyState, resume_sync, sync_batch
from taskweave.sources.change_feed import PAGE_VERSION_SCHEMA
from taskweave.sources.schemas import TASKS_DDL

NOW = dt.datetime(2025, 1, 15, tzinfo=dt.timezone.utc)
DOMAINS = "id string, slug string, name string, description string, is_active boolean, " \
          "created_at timestamp, updated_at timestamp"
VENTURES = "id string, slug string, name string, description string, primary_domain_id string, " \
           "is_active boolean, created_at timestamp, updated_at timestamp"
PROJECTS = "id string, name string, description string, venture_id string, domain_id string, " \
           "area string, status string, priority string, start_date date, target_date date, " \
           "budget decimal(18,2), budget_spent decimal(18,2), revenue_generated decimal(18,2), " \
           "created_at timestamp, updated_at timestamp"
MILESTONES = "id string, name string, description string, project_id string, status string, " \
             "priority string, start_date date, target_date date, created_at timestamp, " \
             "updated_at timestamp"
LINKS = "page_id string, task_id string, external_hash string, last_seen_at timestamp, " \
        "source_edited_at timestamp"
BULK = "source_file string, line_no int, title string, venture string, project string, " \
       "milestone string, status string, priority string, due_date string, focus_date string, " \
       "focus_slot string, assignee string, loaded_at timestamp"


def _state(spark) -> HierarchyState:
    t = NOW - dt.timedelta(days=30)
    domains = spark.createDataFrame(
        [("d-work", "work", "Work", None, True, t, t),
         ("d-health", "health", "Health", None, True, t, t)], DOMAINS)
    ventures = spark.createDataFrame(
        [("v-acme", "acme", "Acme Labs", None, "d-work", True, t, t)], VENTURES)
    return HierarchyState(
        domains, ventures, spark.createDataFrame([], PROJECTS),
        spark.createDataFrame([], MILESTONES), spark.createDataFrame([], TASKS_DDL),
        spark.createDataFrame([], LINKS))


def _bulk_rows(spark):
    t = NOW - dt.timedelta(hours=1)
    lines = [
        ("Draft brief", "acme", "Spring Launch", "Kickoff", "todo", "high", "2025-01-31",
         "2025-01-15", "Deep Work", "a@example.com"),
        ("Book venue", "ACME LABS", "spring launch", "", "in_progress", "low", "", "", "", ""),
        ("Loose end", "acme", "", "Kickoff", "done", "P2", "", "", "Afternoon", ""),
        ("Lost row", "nobody", "Ghost", "", "To Do", "P1", "", "", "", ""),
    ]
    return spark.createDataFrame(
        [("upload.csv", i + 2, *line, t) for i, line in enumerate(lines)], BULK)


def _prop_select(name):
    return {"title": None, "rich_text": None, "select": {"name": name}, "date": None,
            "checkbox": None}


def _page(page_id, edited, title, status="To Do", venture="acme", file="e1", linked=False,
          assignee=None):
    props = {
        "Task": {"title": [{"plain_text": title}], "rich_text": None, "select": None,
                 "date": None, "checkbox": None},
        "Domain": _prop_select("Work"), "Venture": _prop_select(venture),
        "Priority": _prop_select("P1"), "Status": _prop_select(status),
        "Project": {"title": None, "rich_text": [{"plain_text": "Spring Launch"}],
                    "select": None, "date": None, "checkbox": None},
        "Linked": {"title": None, "rich_text": None, "select": None, "date": None,
                   "checkbox": linked},
    }
    if assignee is not None:
        props["Assignee"] = {"title": None, "rich_text": [{"plain_text": assignee}],
                             "select": None, "date": None, "checkbox": None}
    return (page_id, edited, edited, False, file, edited + dt.timedelta(minutes=5), props)


def test_stale_version_is_skipped(spark):
    t = NOW - dt.timedelta(days=2)
    first = sync_batch(_state(spark), spark.createDataFrame(
        [_page("p1", t + dt.timedelta(hours=2), "New title")], PAGE_VERSION_SCHEMA),
        NOW - dt.timedelta(days=7), NOW)
    late = spark.createDataFrame([_page("p1", t, "Old title", file="late")],
                                 PAGE_VERSION_SCHEMA)
    second = sync_batch(first.state, late, NOW - dt.timedelta(days=7), NOW)
    assert second.outcomes.first()["outcome"] == "stale"
    assert second.state.tasks.first()["title"] == "New title"


ROWS = "row_key string, seq int, venture_id string, area string, project string, " \
       "priority string, domain_id string"


def test_venture_resolution_with_domain_fallback(spark):
    state = _state(spark)
    texts = spark.createDataFrame([("ACME",), ("work",), ("Health",), ("nobody",)], "venture string")
    plain = {r["venture_text"]: (r["venture_id"], r["error"]) for r in
             resolve.resolve_venture(texts, state.ventures).collect()}
    assert plain["ACME"] == ("v-acme", None)
    assert plain["work"] == (None, "Venture not found: work")
    fallback = {r["venture_text"]: (r["venture_id"], r["domain_id"], r["error"]) for r in
                resolve.resolve_venture(texts, state.ventures, domains=state.domains).collect()}
    assert fallback["work"] == ("v-acme", "d-work", None)
    assert fallback["Health"] == (None, None, "Venture or domain not found: Health")
    assert fallback["nobody"][2] == "Venture or domain not found: nobody"


def test_merge_overwrites_nulls_and_keeps_identity(spark):
    t = NOW - dt.timedelta(days=3)
    first = sync_batch(_state(spark), spark.createDataFrame(
        [_page("p1", t, "Write plan", assignee="a@example.com")], PAGE_VERSION_SCHEMA),
        NOW - dt.timedelta(days=7), NOW)
    task = first.state.tasks.first()
    assert task["assignee"] == "a@example.com"
    state = HierarchyState(first.state.domains, first.state.ventures, first.state.projects,
                           first.state.milestones, first.state.tasks, first.state.links)
    later = NOW + dt.timedelta(hours=1)
    edited = _page("p1", t + dt.timedelta(hours=2), "Write plan v2")
    second = sync_batch(state, spark.createDataFrame([edited], PAGE_VERSION_SCHEMA),
                        NOW - dt.timedelta(days=7), later)
    rows = second.state.tasks.collect()
    assert len(rows) == 1
    again = rows[0]
    assert again["id"] == task["id"] and again["created_at"] == task["created_at"]
    assert again["title"] == "Write plan v2" and again["assignee"] is None
    link = second.state.links.first()
    assert again["external_hash"] == link["external_hash"] != task["external_hash"]
    outcome = second.outcomes.first()
    assert (outcome["outcome"], outcome["task_id"]) == ("updated", task["id"])
