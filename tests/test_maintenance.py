"""Keyed dimension loads, child inserts, schema conforming, link upserts,
milestone creation and table profiles on small tables built by the tests."""

from __future__ import annotations

import datetime as dt
from pyspark.sql import types as T

from taskweave.operators import audits

from tests.test_merge import  NOW, VENTURES

T0 = dt.datetime(2024, 12, 1)


def _ventures(spark):
    return spark.createDataFrame([
        ("v-acme", "acme", "Acme", "old text", "d-work", True, T0, T0),
        ("v-club", "club", "Club", None, "d-rel", True, T0, T0),
    ], VENTURES)


def test_table_profile_reports_absent_tables_and_missing_columns(spark):
    tasks = spark.createDataFrame([("t1", "x")], "id string, title string")
    profile = audits.table_profile(
        spark, {"tasks": tasks, "sync_state": None},
        {"tasks": ("id", "title", "status"), "sync_state": ("source",)})
    got = {r["table_name"]: (r["exists"], r["row_count"], list(r["missing_columns"]))
           for r in profile.collect()}
    assert got == {"tasks": (True, 1, ["status"]), "sync_state": (False, None, [])}
