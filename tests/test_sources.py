"""Reading landed files: page exports as JSON lines or paged envelopes, and
uploaded bulk CSV / JSONL files with their line numbers."""

from __future__ import annotations

import csv
import datetime as dt
import json
import os

from pyspark.sql import functions as F
from taskweave.sources.catalog import Catalog
from taskweave.sources.change_feed import read_exports

LOADED = dt.datetime(2025, 1, 15, 9, 30)


def test_json_exports_round_trip(spark, small_dir, scratch):
    versions = Catalog(spark, small_dir).page_versions
    # Microsecond times, so the written text keeps every digit of the table.
    versions.write.option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(
        f"{scratch}/exports")
    back = read_exports(spark, f"{scratch}/exports", fmt="json")
    cols = ["id", "last_edited_time", "created_time", "archived", "export_file", "exported_at"]

    def rows(df):
        # Map entries in key order, so both sides print alike.
        entries = F.array_sort(F.map_entries("properties")).alias("properties")
        return sorted((repr(tuple(r)) for r in df.select(*cols, entries).collect()))

    assert rows(back) == rows(versions)


def test_json_export_envelopes_are_unpacked(spark, scratch):
    # Made-up pages in the paged envelope of the page source, and one plain line.
    def page(page_id, title):
        return {"id": page_id, "last_edited_time": "2025-01-10T08:00:00.000Z",
                "created_time": "2025-01-01T08:00:00.000Z", "archived": False,
                "properties": {"Task": {"title": [{"plain_text": title}]}}}

    os.makedirs(f"{scratch}/landing")
    with open(f"{scratch}/landing/batch-1.json", "w") as fh:
        fh.write(json.dumps({"results": [page("p1", "First"), page("p2", "Second")]}) + "\n")
        fh.write(json.dumps(page("p3", "Third")) + "\n")
    pages = read_exports(spark, f"{scratch}/landing", fmt="json")
    got = {r["id"]: (r["properties"]["Task"]["title"][0]["plain_text"], r["export_file"])
           for r in pages.collect()}
    assert sorted(got) == ["p1", "p2", "p3"]
    assert got["p2"][0] == "Second"
    assert all(name.endswith("batch-1.json") for _, name in got.values())


BULK_HEADER = ["title", "venture", "project", "milestone", "status", "priority", "due_date",
               "focus_date", "focus_slot", "assignee"]
# Made-up upload lines: a repeated line, an empty field and a non-ASCII title.
BULK_LINES = [
    ["Draft brief", "acme", "Spring Launch", "Kickoff", "todo", "high", "2025-01-31", "", "",
     "a@example.com"],
    ["Book venue", "ACME LABS", "spring launch", "", "in_progress", "low", "", "", "", ""],
    ["Book venue", "ACME LABS", "spring launch", "", "in_progress", "low", "", "", "", ""],
    ["Überprüfen", "nobody", "", "", "done", "P2", "31/01/2025", "", "", ""],
]
