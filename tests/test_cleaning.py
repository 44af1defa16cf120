"""Cleaning dialects, slot matching and the page fingerprint on hand-made
vectors, including odd inputs (NULL, empty, emoji-only, digits)."""

from __future__ import annotations

import hashlib
import json

import pytest
from pyspark.sql import functions as F

from taskweave.functions import cleaning
from taskweave.functions.cleaning import (
    canonical_slot_for_hash,
    clean_priority,
    clean_status,
    match_slot,
    plain_slot,
)
from taskweave.functions.dates import parse_day_text
from taskweave.operators import capture

PRIORITY_CASES = [
    # raw, sync, bulk, unify
    (None, None, "P2", None),
    ("", None, "P2", "P2"),
    ("not urgent", "P0", "P0", "P0"),
    ("🔴 P1", "P1", "P1", "P1"),
    ("🔥", "P1", "P2", "P2"),
    ("follow up", "P3", "P3", "P3"),
    ("4-NOT SPECIFIED", "P2", "P2", "P2"),
    ("High", "P1", "P1", "P1"),
    ("🟡", "P2", "P2", "P2"),
    ("🟢", "P3", "P2", "P2"),
]

STATUS_CASES = [
    # raw, sync, bulk, migration
    (None, None, "To Do", "To Do"),
    ("in_progress", "In Progress", "In Progress", "In Progress"),
    ("Completed", "Done", "Done", "To Do"),
    ("incomplete", "Done", "To Do", "To Do"),
    ("✅ done", "To Do", "Done", "To Do"),
    ("🚧 In Progress", "In Progress", "To Do", "To Do"),
    ("🚧 in progress", "To Do", "To Do", "To Do"),
    ("⏸️ On Hold", "On Hold", "On Hold", "On Hold"),
    ("Blocked", "To Do", "To Do", "To Do"),
    ("", None, "To Do", "To Do"),
    ("Done", "Done", "Done", "Done"),
    ("🔄 In Progress", "In Progress", "In Progress", "In Progress"),
]

SLOT_CASES = [
    # raw, sync, bulk
    ("Admin Block 2", "Admin Block 2", "Admin Block 2"),
    ("Admin Block", "Admin Block 1", "Admin Block 1"),
    ("Deep Work", "Deep Work Block 1", "Deep Work Block 1"),
    ("Morning", "Morning Routine", "Morning Routine"),
    ("Afternoon", None, None),
    (None, None, None),
    ("", None, None),
    ("🎯 Deep Work Block 2", "Deep Work Block 2", "Deep Work Block 2"),
    ("🎯 Deep Work", "Deep Work Block 1", None),
    ("🎯", "Morning Routine", None),
    ("2", "Morning Routine", "Deep Work Block 2"),
    ("deep_work%", None, None),
]


def _one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "raw string")


def test_priority_dialects(spark):
    df = _one_column(spark, [c[0] for c in PRIORITY_CASES]).select(
        "raw", clean_priority("raw", "sync").alias("sync"),
        clean_priority("raw", "bulk").alias("bulk"), clean_priority("raw", "unify").alias("unify"))
    got = {r["raw"]: (r["sync"], r["bulk"], r["unify"]) for r in df.collect()}
    for raw, *expected in PRIORITY_CASES:
        assert got[raw] == tuple(expected), raw


def test_status_dialects(spark):
    df = _one_column(spark, [c[0] for c in STATUS_CASES]).select(
        "raw", clean_status("raw", "sync").alias("sync"),
        clean_status("raw", "bulk").alias("bulk"),
        clean_status("raw", "migration").alias("migration"))
    got = {r["raw"]: (r["sync"], r["bulk"], r["migration"]) for r in df.collect()}
    for raw, *expected in STATUS_CASES:
        assert got[raw] == tuple(expected), raw


def test_slot_matching(spark):
    df = _one_column(spark, [c[0] for c in SLOT_CASES]).select(
        "raw", match_slot("raw", "sync").alias("sync"), match_slot("raw", "bulk").alias("bulk"))
    got = {r["raw"]: (r["sync"], r["bulk"]) for r in df.collect()}
    for raw, *expected in SLOT_CASES:
        assert got[raw] == tuple(expected), raw


def test_cleaning_is_idempotent(spark):
    raws = [c[0] for c in STATUS_CASES] + [c[0] for c in PRIORITY_CASES]
    df = _one_column(spark, raws)
    once = df.select(clean_status("raw", "migration").alias("s"),
                     clean_priority("raw", "bulk").alias("p"), plain_slot("raw").alias("f"))
    twice = once.select(clean_status("s", "migration").alias("s"),
                        clean_priority("p", "bulk").alias("p"), plain_slot("f").alias("f"))
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(
        map(tuple, twice.collect()), key=repr)


def test_canonical_slot_for_hash(spark):
    df = _one_column(spark, ["🎯 deep work block 1", "  Admin Block 2 ", None, "Custom slot"])
    got = [r[0] for r in df.select(canonical_slot_for_hash("raw")).collect()]
    assert got == ["Deep Work Block 1", "Admin Block 2", "", "Custom slot"]


@pytest.mark.parametrize("text, day, good", [
    ("2025-01-31", "2025-01-31", True),
    ("2025-01-31T23:30:00-05:00", "2025-01-31", True),
    ("2025-01-31 10:00", "2025-01-31", True),
    ("", None, True),
    (None, None, True),
    ("2025", None, False),
    ("31/01/2025", None, False),
    ("2025-02-30", None, False),
    ("2025-13-01", None, False),
    ("tomorrow", None, False),
])
def test_day_text(spark, text, day, good):
    parsed, ok = parse_day_text(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(
        parsed.cast("string").alias("d"), ok.alias("ok")).first()
    assert (row["d"], row["ok"]) == (day, good)


def _page(spark, properties):
    from taskweave.sources.change_feed import PAGE_VERSION_SCHEMA
    import datetime as dt
    ts = dt.datetime(2025, 1, 10, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [("p1", ts, ts, False, "export/x.jsonl", ts, properties)], PAGE_VERSION_SCHEMA)


def _text(value):
    return {"title": None, "rich_text": [{"plain_text": value}] if value is not None else [],
            "select": None, "date": None, "checkbox": None}


def _props(**overrides):
    text = _text
    props = {
        "Task": {"title": [{"plain_text": "Draft launch brief"}], "rich_text": None,
                 "select": None, "date": None, "checkbox": None},
        "Domain": {"title": None, "rich_text": None, "select": {"name": "Work"}, "date": None,
                   "checkbox": None},
        "Venture": {"title": None, "rich_text": None, "select": {"name": "Acme"}, "date": None,
                    "checkbox": None},
        "Project": text("Spring Launch"),
        "Milestone": text("Kickoff"),
        "Priority": {"title": None, "rich_text": None, "select": {"name": "High"}, "date": None,
                     "checkbox": None},
        "Status": {"title": None, "rich_text": None, "select": {"name": "To do"}, "date": None,
                   "checkbox": None},
        "Assignee": text("a@example.com"),
        "Due Date": {"title": None, "rich_text": None, "select": None,
                     "date": {"start": "2025-01-31"}, "checkbox": None},
        "Focus Date": {"title": None, "rich_text": None, "select": None,
                       "date": {"start": "2025-01-15"}, "checkbox": None},
        "Focus Slot": {"title": None, "rich_text": None,
                       "select": {"name": "🎯 Deep Work Block 1"}, "date": None, "checkbox": None},
        "Linked": {"title": None, "rich_text": None, "select": None, "date": None,
                   "checkbox": False},
        "Supabase Task ID": text(None),
    }
    props.update(overrides)
    return props


EXPECTED_JSON = {
    "title": "Draft launch brief", "domain": "work", "venture": "acme",
    "project": "Spring Launch", "milestone": "Kickoff", "priority": "P1", "due": "2025-01-31",
    "assignee": "a@example.com", "status": "To Do", "focusSlot": "Deep Work Block 1",
    "focusDate": "2025-01-15",
}


def test_fingerprint_matches_compact_json_sha256(spark):
    expected = hashlib.sha256(
        json.dumps(EXPECTED_JSON, separators=(",", ":"), ensure_ascii=False).encode()).hexdigest()
    assert expected == "ddce322f9201154d4f0c102d489c04ee714373f2450bc97d7a8d4119b199d6a6"
    got = capture.page_fingerprint(_page(spark, _props())).first()["hash"]
    assert got == expected


def test_fingerprint_ignores_link_and_slot_emoji_but_not_status(spark):
    base = capture.page_fingerprint(_page(spark, _props())).first()["hash"]
    linked = _props(Linked={"title": None, "rich_text": None, "select": None, "date": None,
                            "checkbox": True})
    plain_slot_props = _props(**{"Focus Slot": {"title": None, "rich_text": None,
                                                "select": {"name": "Deep Work Block 1"},
                                                "date": None, "checkbox": None}})
    done = _props(Status={"title": None, "rich_text": None, "select": {"name": "Done"},
                          "date": None, "checkbox": None})
    assert capture.page_fingerprint(_page(spark, linked)).first()["hash"] == base
    assert capture.page_fingerprint(_page(spark, plain_slot_props)).first()["hash"] == base
    assert capture.page_fingerprint(_page(spark, done)).first()["hash"] != base


def test_flatten_page_fields(spark):
    row = capture.flatten_pages(_page(spark, _props())).first()
    assert row["title"] == "Draft launch brief"
    assert row["domain"] == "work" and row["venture"] == "acme" and row["area"] == "acme"
    assert row["priority"] == "High" and row["status"] == "To do"
    assert row["focus_slot"] == "🎯 Deep Work Block 1"
    assert row["linked"] is False and row["source_task_id"] is None


def test_flatten_missing_properties(spark):
    # Made-up page with only a title fragment list that is empty.
    props = {"Task": {"title": [], "rich_text": None, "select": None, "date": None,
                      "checkbox": None}}
    row = capture.flatten_pages(_page(spark, props)).first()
    assert row["title"] == "Untitled"
    assert row["domain"] is None and row["area"] is None and row["linked"] is False


def _legacy_props(**overrides):
    # Made-up page of the older task database layout.
    props = {
        "Title": {"title": [{"plain_text": "Call the bank"}, {"plain_text": " later"}],
                  "rich_text": None, "select": None, "date": None, "checkbox": None},
        "Area": {"title": None, "rich_text": None, "select": {"name": "Finance"}, "date": None,
                 "checkbox": None},
        "Project": _text(""),
        "Priority": {"title": None, "rich_text": None, "select": {"name": "🔴 P1"}, "date": None,
                     "checkbox": None},
        "Status": {"title": None, "rich_text": None, "select": {"name": "in progress"},
                   "date": None, "checkbox": None},
        "Due": {"title": None, "rich_text": None, "select": None,
                "date": {"start": "2025-02-01"}, "checkbox": None},
        "Focus Slot": {"title": None, "rich_text": None,
                       "select": {"name": "📋 Admin Block 1"}, "date": None, "checkbox": None},
        "Linked ✅": {"title": None, "rich_text": None, "select": None, "date": None,
                      "checkbox": True},
    }
    props.update(overrides)
    return props


def test_legacy_flatten_reads_old_names_and_cleans_nothing(spark):
    row = capture.flatten_legacy_pages(_page(spark, _legacy_props())).first()
    assert row["title"] == "Call the bank"
    assert row["area"] == "finance"
    assert row["project"] is None and row["milestone"] is None
    assert row["priority"] == "🔴 P1" and row["status"] == "in progress"
    assert row["due_date"] == "2025-02-01" and row["focus_slot"] == "📋 Admin Block 1"
    assert row["linked"] is True


def test_legacy_fingerprint_is_raw_compact_json(spark):
    expected = {
        "title": "Call the bank", "area": "finance", "project": "", "milestone": "",
        "priority": "🔴 P1", "due": "2025-02-01", "assignee": "", "status": "in progress",
        "focusSlot": "📋 Admin Block 1", "focusDate": "",
    }
    digest = hashlib.sha256(
        json.dumps(expected, separators=(",", ":"), ensure_ascii=False).encode()).hexdigest()
    page = _page(spark, _legacy_props())
    assert page.select(capture.legacy_fingerprint_column().alias("h")).first()["h"] == digest


def test_legacy_route_skips_pages_without_area(spark):
    no_area = _legacy_props(Area={"title": None, "rich_text": None, "select": {"name": ""},
                                  "date": None, "checkbox": None})
    flat = capture.flatten_legacy_pages(_page(spark, no_area))
    assert capture.route_legacy(flat).first()["skip_reason"] == "no_area"
    flat = capture.flatten_legacy_pages(_page(spark, _legacy_props()))
    assert capture.route_legacy(flat).first()["skip_reason"] is None


def test_fingerprint_escapes_control_characters_like_json_stringify(spark):
    # Made-up title mixing a literal backslash, control characters and the
    # text of an escape sequence.
    title = "x\\\x0b y \\u000B z \x1f\x1b end\\"
    props = _props(Task={"title": [{"plain_text": title}], "rich_text": None, "select": None,
                         "date": None, "checkbox": None})
    fields = dict(EXPECTED_JSON, title=title)
    expected = hashlib.sha256(
        json.dumps(fields, separators=(",", ":"), ensure_ascii=False).encode()).hexdigest()
    assert capture.page_fingerprint(_page(spark, props)).first()["hash"] == expected


def test_only_emoji_are_stripped_from_slots(spark):
    rows = spark.createDataFrame([("\u2600 Deep Work",), ("\u25cf Morning",), ("\u2713 Admin",), ("\u2192 Next",),
                                  ("\U0001f680 3 # Admin",)], "slot string")
    got = [r[0] for r in rows.select(cleaning.strip_slot_prefix("slot")).collect()]
    assert got == ["Deep Work", "\u25cf Morning", "\u2713 Admin", "\u2192 Next", "Admin"]
