"""Constraint findings and project pace against brute-force versions in pandas."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from taskweave.operators import audits, kpis
from taskweave.sources.catalog import Catalog

TABLES = ("domains", "ventures", "projects", "milestones", "tasks")


def _brute_force(frames: dict[str, pd.DataFrame], vocabulary: str) -> list[tuple]:
    rules = audits.Rules()
    out = []

    def text(v):
        return None if v is None or (isinstance(v, float) and pd.isna(v)) else str(v)

    for table, columns in rules.not_null.items():
        for column in columns:
            for _, row in frames[table].iterrows():
                if text(row[column]) is None:
                    out.append((table, "not_null", column, text(row["id"]), None))
    for (table, column), allowed in audits.Rules.checks(vocabulary).items():
        for _, row in frames[table].iterrows():
            value = text(row[column])
            if value is not None and value not in allowed:
                out.append((table, "check", column, text(row["id"]), value))
    for table, columns in rules.unique.items():
        for column in columns:
            values = [text(v) for v in frames[table][column]]
            counts = pd.Series([v for v in values if v is not None]).value_counts()
            for _, row in frames[table].iterrows():
                value = text(row[column])
                if value is not None and counts.get(value, 0) > 1:
                    out.append((table, "unique", column, text(row["id"]), value))
    for (table, column), (parent, parent_column) in rules.foreign.items():
        keys = {text(v) for v in frames[parent][parent_column]}
        for _, row in frames[table].iterrows():
            value = text(row[column])
            if value is not None and value not in keys:
                out.append((table, "foreign_key", column, text(row["id"]), value))
    return sorted(out, key=repr)


@pytest.mark.parametrize("vocabulary", ["strict", "tolerant"])
@pytest.mark.parametrize("folder", ["small", "odd"])
def test_constraint_violations_match_brute_force(spark, small_dir, odd_dir, folder, vocabulary):
    base = small_dir if folder == "small" else odd_dir
    catalog = Catalog(spark, base)
    tables = {t: catalog.read(t) for t in TABLES}
    frames = {t: pd.read_parquet(f"{base}/{t}.parquet") for t in TABLES}
    got = sorted((tuple(r) for r in audits.constraint_violations(tables, vocabulary).collect()),
                 key=repr)
    assert got == _brute_force(frames, vocabulary)


def _pace_brute_force(base: str, as_of: dt.date, tolerance: float = 10.0) -> list[tuple]:
    projects = pd.read_parquet(f"{base}/projects.parquet")
    milestones = pd.read_parquet(f"{base}/milestones.parquet")
    tasks = pd.read_parquet(f"{base}/tasks.parquet")
    done = {"Done", "✅ Done", "completed"}
    by_milestone: dict[str, list[int]] = {}
    for _, t in tasks.iterrows():
        if t["milestone_id"] is None:
            continue
        counts = by_milestone.setdefault(t["milestone_id"], [0, 0])
        counts[0] += 1
        counts[1] += int(t["status"] in done)
    per_project: dict[str, list[int]] = {}
    for _, m in milestones.iterrows():
        if m["project_id"] is None:
            continue
        total, finished = by_milestone.get(m["id"], [0, 0])
        agg = per_project.setdefault(m["project_id"], [0, 0, 0])
        agg[0] += 1
        agg[1] += total
        agg[2] += finished
    out = []
    for _, p in projects.iterrows():
        n_milestones, total, finished = per_project.get(p["id"], [0, 0, 0])
        start, target = p["start_date"], p["target_date"]
        start = None if pd.isna(start) else start
        target = None if pd.isna(target) else target
        expected = None
        if start is not None and target is not None and (target - start).days > 0:
            expected = max(0.0, min(100.0, (as_of - start).days * 100.0 / (target - start).days))
        progress = finished * 100.0 / total if total > 0 else None
        elapsed = (as_of - start).days if start is not None else None
        per_day = finished / elapsed if elapsed is not None and elapsed > 0 else None
        if expected is None or progress is None:
            verdict = None
        elif progress > expected + tolerance:
            verdict = "ahead"
        elif progress < expected - tolerance:
            verdict = "behind"
        else:
            verdict = "on_pace"
        out.append((p["id"], n_milestones, total, finished, progress, expected, per_day, verdict))
    return out


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return abs(a - b) < 1e-9
    return a == b


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_project_pace_matches_brute_force(spark, small_dir, odd_dir, folder):
    base = small_dir if folder == "small" else odd_dir
    catalog = Catalog(spark, base)
    as_of = dt.date(2025, 1, 15)
    got = {r["project_id"]: (r["project_id"], r["milestones"], r["total_tasks"], r["done_tasks"],
                             r["progress_pct"], r["expected_pct"], r["tasks_per_day"],
                             r["pace_status"])
           for r in kpis.project_pace(catalog.projects, catalog.milestones, catalog.tasks,
                                      as_of).collect()}
    expected = _pace_brute_force(base, as_of)
    assert len(got) == len(expected)
    for row in expected:
        assert all(_close(a, b) for a, b in zip(got[row[0]], row)), (got[row[0]], row)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_issue_summary_matches_brute_force(spark, small_dir, odd_dir, folder):
    base = small_dir if folder == "small" else odd_dir
    catalog = Catalog(spark, base)
    tasks = pd.read_parquet(f"{base}/tasks.parquet")
    projects = pd.read_parquet(f"{base}/projects.parquet")
    milestones = pd.read_parquet(f"{base}/milestones.parquet")
    project_ids = set(projects["id"])
    items: dict[str, list[str]] = {}
    weights: dict[str, int] = {}

    def add(issue, item, weight=1):
        items.setdefault(issue, []).append(item)
        weights[issue] = weights.get(issue, 0) + weight

    for prefix, child in (("task", tasks), ("milestone", milestones)):
        for _, row in child.iterrows():
            if row["project_id"] is None:
                add(f"{prefix}_null_project", row["id"])
            elif row["project_id"] not in project_ids:
                add(f"{prefix}_dangling_project", row["id"])
    used = {p for p in tasks["project_id"] if p is not None}
    for pid in projects["id"]:
        if pid not in used:
            add("unused_project", pid)
    for key, n in projects["name"].dropna().str.lower().value_counts().items():
        if n > 1:
            add("duplicate_project_name", key, n - 1)

    summary = audits.issue_summary(
        audits.hierarchy_findings(catalog.tasks, catalog.projects, catalog.milestones))
    got = {r["issue_type"]: r for r in summary.collect()}
    assert sorted(got) == sorted(k for k, w in weights.items() if w > 0)
    for issue, row in got.items():
        assert row["count"] == weights[issue]
        assert row["more"] == max(weights[issue] - 5, 0)
        samples = list(row["samples"])
        assert len(samples) == len(set(samples)) == min(5, len(items[issue]))
        assert set(samples) <= set(items[issue])


def test_alias_violations_lists_every_broken_rule(spark):
    ids = spark.createDataFrame([("d",), ("v",)], "id string")
    rows = [("m", "a", "d", None), ("m", "b", None, None), ("p", "a", "gone", "v"), ("p", None, "d", "gone"),
            ("p", None, "d", "v"), ("p", "A", "d", "v")]
    aliases = spark.createDataFrame(rows, "source string, legacy_area_key string, domain_id string, venture_id string")
    got = sorted((r["source"], r["legacy_area_key"] or "", r["rule"])
                 for r in audits.alias_violations(aliases, ids, ids).collect())
    assert got == [("m", "a", "duplicate_key"), ("m", "b", "no_target"), ("p", "", "missing_key"),
                   ("p", "", "missing_key"), ("p", "", "unknown_venture"), ("p", "a", "duplicate_key"),
                   ("p", "a", "unknown_domain")]
