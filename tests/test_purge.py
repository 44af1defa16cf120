"""Deletes that follow the references between tables."""

from __future__ import annotations

from dataclasses import replace

import pytest

from taskweave.plans import purge


@pytest.fixture
def tables(spark):
    def table(columns, *rows):
        return spark.createDataFrame(list(rows), ", ".join(f"{c} string" for c in columns.split()))

    return {
        "ventures": table("id primary_domain_id", ("v1", "d1"), ("v2", "d1")),
        "projects": table("id venture_id domain_id", ("p1", "v1", "d1"), ("p2", "v2", "d1"), ("p3", None, None)),
        "milestones": table("id project_id", ("m1", "p1"), ("m2", "p2"), ("m3", None)),
        "tasks": table("id venture_id project_id milestone_id domain_id", ("t1", None, "p1", "m1", "d1"),
                       ("t2", "v2", "p2", None, None), ("t3", None, None, "m1", None), ("t4", None, None, None, None)),
        "task_links": table("page_id task_id", ("a", "t1"), ("b", "t2"), ("c", None)),
    }


def _ids(spark, *ids):
    return spark.createDataFrame([(i,) for i in ids], "id string")


def _report(plan):
    return {r.table_name: (r.deleted, r.nulled, r.blockers) for r in plan.report.collect()}


def test_cascades_run_until_no_row_is_added(spark, tables):
    everything = [replace(r, action=purge.CASCADE) for r in purge.REFERENCES]
    plan = purge.delete_rows(tables, "projects", _ids(spark, "p1"), everything)
    left = {name: {r[0] for r in df.collect()} for name, df in plan.tables.items()}
    assert left == {"ventures": {"v1", "v2"}, "projects": {"p2", "p3"}, "milestones": {"m2", "m3"},
                    "tasks": {"t2", "t4"}, "task_links": {"b", "c"}}


def test_references_in_a_circle(spark):
    parts = spark.createDataFrame([("a", "c"), ("b", "a"), ("c", "b"), ("d", None), ("e", "d")], "id string, of string")
    plan = purge.delete_rows({"parts": parts}, "parts", _ids(spark, "a"),
                             [purge.Reference("parts", "of", "parts", purge.CASCADE)])
    assert {r.id for r in plan.tables["parts"].collect()} == {"d", "e"}


def test_nothing_to_delete(spark, tables):
    plan = purge.delete_rows(tables, "projects", _ids(spark))
    assert not plan.refused and set(_report(plan).values()) == {(0, 0, 0)}
    assert plan.tables["projects"].count() == 3
