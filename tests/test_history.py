"""Page histories, drift and the outbox against plain Python over the tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

from taskweave import jobs
from taskweave.operators import capture
from taskweave.sources.catalog import Catalog
from taskweave.sources.change_feed import latest_versions

from tests.test_merge import NOW


def expected_history(versions) -> list[tuple]:
    rows = versions.select("id", "last_edited_time", "exported_at", "export_file",
                           capture.content_column().alias("c"), capture.fingerprint_column().alias("hash")).collect()
    chosen = {}
    for r in sorted(rows, key=lambda r: (r.last_edited_time, r.exported_at, r.export_file)):
        chosen[r.id, r.last_edited_time] = r
    pages = collections.defaultdict(list)
    for r in chosen.values():
        before = pages[r.id][-1][1] if pages[r.id] else None
        changed = [n for n in capture.CONTENT_FIELDS if before and r.c[n] != before.c[n]]
        pages[r.id].append((changed if changed or not before else None, r))
    out = []
    for page, steps in pages.items():
        kept = [(changed, r) for changed, r in steps if changed is not None]
        ends = [r.last_edited_time for _, r in kept[1:]] + [None]
        out += [(page, r.last_edited_time, end, r.hash, changed) for (changed, r), end in zip(kept, ends)]
    return sorted(out, key=repr)


def test_outbox_after_merge(spark, odd_dir):
    c = Catalog(spark, odd_dir)
    rows = jobs.writeback_after_merge(spark, odd_dir).collect()
    assert len({r.page_id for r in rows}) == len(rows) > 0
    tasks = {}
    for t in sorted(c.tasks.collect(), key=lambda t: t.id, reverse=True):
        tasks[t.page_id] = t.id
    flat = {r.id: r for r in capture.flatten_pages(latest_versions(c.page_versions)).collect()}
    for r in rows:
        assert r.existing_task_id == tasks.get(r.page_id) and r.linked
        assert r.task_id == r.existing_task_id or (r.existing_task_id is None and r.task_id)
        page = flat[r.page_id]
        assert not page.linked or page.source_task_id != r.task_id
    # Everything that was merged and left out agrees with its task.
    merged = {r.page_id: r.task_id for r in jobs.merge_tasks(spark, odd_dir).collect()}
    for page in merged.keys() - {r.page_id for r in rows}:
        assert flat[page].linked and flat[page].source_task_id == tasks[page]


def test_bulk_queue_after_a_pass(spark, odd_dir):
    rows = jobs.bulk_staging_state(spark, odd_dir).collect()
    accepted = jobs.load_staging(spark, odd_dir).where("accepted").collect()
    assert collections.Counter((r.source_file, r.line_no, r.title) for r in rows) == collections.Counter(
        (r.source_file, r.line_no, r.title) for r in accepted)
    known = {t for v in Catalog(spark, odd_dir).ventures.collect() for t in (v.slug.lower(), v.name.lower())}
    made = [r.created_task_id for r in rows if r.created_task_id]
    assert len(set(made)) == len(made)
    for r in rows:
        good = r.venture.lower() in known
        assert r.attempts == 1 and good == (r.created_task_id is not None) == (r.processed_at is not None)
        assert r.error_message == (None if good else f"Venture not found: {r.venture}")


def test_legacy_pages_become_tasks(spark, odd_dir):
    c = Catalog(spark, odd_dir)
    rows = {r.page_id: r for r in jobs.migrate_legacy_pages(spark, odd_dir).collect()}
    pages = capture.flatten_legacy_pages(latest_versions(c.legacy_page_versions, "1970-01-01")).collect()
    assert rows.keys() == {p.id for p in pages}
    aliases = {r.legacy_area_key: r for r in c.area_map.collect()}
    domains = {r.slug: r.id for r in c.domains.collect()}
    ventures = {r.slug: r for r in c.ventures.collect()}
    homes = {r.id: r.primary_domain_id for r in c.ventures.collect()}
    for p in pages:
        row, area = rows[p.id], p.area and p.area.strip(" ")
        if area in aliases:
            venture = aliases[area].venture_id
            home = (homes.get(venture) if venture else aliases[area].domain_id, venture)
        elif area in domains:
            home = (domains[area], None)
        else:
            home = (ventures[area].primary_domain_id, ventures[area].id) if area in ventures else None
        assert (row.outcome == "no_area") == (p.area is None)
        if row.outcome == "migrated":
            assert (row.domain_id, row.venture_id) == home and row.status and row.priority
        else:
            assert {row[f] for f in ("domain_id", "venture_id", "priority", "status", "due_date")} == {None}
        if home is None:
            assert row.outcome != "migrated"
