"""One incremental sync pass from the page feed into the hierarchy.

The pass is a single composition of DataFrame steps:

1. current version of every page edited since the cursor (``max_by`` per
   page, late exports included);
2. flatten, fingerprint and route: pages missing a required field are
   skips, pages whose link already holds the same fingerprint are
   ``already_synced``, versions older than the one applied are ``stale``;
3. clean priority, status and slot; type the dates; resolve the venture
   (which decides the domain); rows failing either are errors, kept with
   their message instead of stopping the pass;
4. create missing projects and milestones, upsert tasks by page id;
5. new link rows, the write-back outbox, the cursor and a run summary.

Nothing is written unless ``commit_sync`` is called, so a dry run reports
the real outcomes of the same plan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.functions.cleaning import clean_priority, clean_status, match_slot
from taskweave.functions.dates import parse_day_text
from taskweave.operators import capture, merge
from taskweave.operators.common import as_timestamp, half_up_percent
from taskweave.operators.resolve import resolve_venture_column
from taskweave.sources.change_feed import latest_versions
from taskweave.session import key_hashes, materialize, rows_among
from taskweave.sources.store import KEYS, TableStore


@dataclass(frozen=True)
class HierarchyState:
    """The tables a sync pass reads and rewrites."""

    domains: DataFrame
    ventures: DataFrame
    projects: DataFrame
    milestones: DataFrame
    tasks: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class SyncResult:
    state: HierarchyState
    outcomes: DataFrame
    writeback: DataFrame
    cursor: DataFrame
    summary: DataFrame
    new_projects: DataFrame
    new_milestones: DataFrame
    ready_rows: DataFrame
    merged: DataFrame


def _task_rows(pages: DataFrame) -> DataFrame:
    """Cleaned, typed merge rows from flat pages, with an ``error`` column."""
    due, due_ok = parse_day_text(F.col("due_date"))
    focus, focus_ok = parse_day_text(F.col("focus_date"))
    rows = pages.select(
        F.col("id").alias("row_key"),
        F.struct(F.col("last_edited_time"), F.col("id")).alias("seq"),
        F.col("id").alias("page_id"), "hash", "last_edited_time", "title", "venture",
        "project", "milestone",
        clean_priority("priority", "sync").alias("priority"),
        clean_status("status", "sync").alias("status"),
        due.alias("due_date"), focus.alias("focus_date"),
        match_slot("focus_slot", "sync").alias("focus_slot"),
        "assignee", "linked", "source_task_id", "skip_reason", "already_synced", "stale",
        F.when(~due_ok, F.concat(F.lit("Invalid date: "), F.col("due_date")))
        .when(~focus_ok, F.concat(F.lit("Invalid date: "), F.col("focus_date")))
        .alias("date_error"),
    )
    return rows


def sync_batch(state: HierarchyState, versions: DataFrame, since: dt.datetime | str,
               now: dt.datetime | str, source: str = "pages",
               skip_stale: bool = True) -> SyncResult:
    """Run one sync pass of ``versions`` (page versions) over ``state``.

    ``skip_stale`` leaves out versions older than the one their link names.
    Turn it off where ``versions`` is the whole feed up to now, whose newest
    version of a page is the right one by itself."""
    current = latest_versions(versions, since, columns=("properties",)).withColumn(
        "hash", capture.fingerprint_column())
    flat = capture.flatten_pages(current, keep=("id", "last_edited_time", "hash"))
    routed = capture.route_required(flat)
    # One join with the links decides both "already synced" and "stale".
    checked = capture.detect_changes(routed, state.links, carry=("source_edited_at",))
    classified = checked.withColumn("stale", merge.is_stale() & F.lit(skip_stale)).drop("source_edited_at")
    # Every later step reads these rows, so they are cleaned and resolved once.
    rows = materialize(resolve_venture_column(_task_rows(classified), state.ventures, "venture").withColumn(
        "error", F.coalesce(F.col("date_error"), F.col("error"))))
    is_skipped = F.col("skip_reason").isNotNull() | F.col("already_synced") | F.col("stale")
    candidates = rows.where(~is_skipped)
    good = candidates.where(F.col("error").isNull())

    # Only projects and milestones that the pages name are grouped and joined.
    projects = materialize(rows_among(
        state.projects, key_hashes(good, F.col("venture_id"), F.lower("project")),
        F.col("venture_id"), F.lower("name")))
    new_projects, project_keys = merge.ensure_projects(good, projects, now)
    with_project = materialize(merge.attach_parents(good, project_keys))
    milestones = materialize(rows_among(
        state.milestones, key_hashes(with_project, F.col("project_id"), F.lower("milestone")),
        F.col("project_id"), F.lower("name")))
    new_milestones, milestone_keys = merge.ensure_milestones(with_project, milestones, now)
    new_projects = materialize(new_projects)
    new_milestones = materialize(new_milestones)
    ready = materialize(merge.attach_parents(with_project, None, milestone_keys))
    tasks, merged = merge.merge_tasks(state.tasks, ready, now)
    merged = materialize(merged)

    merged_pages = merged.join(
        ready.select("row_key", "hash", "last_edited_time", "linked", "source_task_id"),
        "row_key")
    links = merge.upsert_links(state.links, merged_pages, now)
    writeback = merged_pages.where(
        ~F.col("linked") | F.col("source_task_id").isNull()
        | (F.col("source_task_id") != F.col("task_id"))
    ).select("page_id", "task_id", F.lit(True).alias("linked"),
             F.when(~F.col("created"), F.col("task_id")).alias("existing_task_id"))

    no_task = F.lit(None).cast("string").alias("task_id")
    errors = candidates.where(F.col("error").isNotNull()).select(
        F.col("row_key").alias("id"), F.lit("error").alias("outcome"),
        F.col("error").alias("detail"), no_task)
    written = merged.select(
        F.col("row_key").alias("id"),
        F.when(F.col("created"), F.lit("created")).otherwise(F.lit("updated")).alias("outcome"),
        F.lit(None).cast("string").alias("detail"), "task_id")
    skipped = rows.where(is_skipped).select(
        F.col("row_key").alias("id"),
        F.when(F.col("skip_reason").isNotNull(), F.lit("skipped"))
        .when(F.col("already_synced"), F.lit("already_synced"))
        .otherwise(F.lit("stale")).alias("outcome"),
        F.col("skip_reason").alias("detail"), no_task,
    )
    outcomes = written.unionByName(errors).unionByName(skipped)

    cursor = capture.advance_cursor(versions, since, source).withColumn(
        "updated_at", as_timestamp(now))
    new_state = replace(
        state,
        projects=merge.append_rows(state.projects, new_projects),
        milestones=merge.append_rows(state.milestones, new_milestones),
        tasks=tasks, links=links,
    )
    return SyncResult(new_state, outcomes, writeback, cursor, run_summary(outcomes),
                      new_projects, new_milestones, ready, merged)


def run_summary(outcomes: DataFrame) -> DataFrame:
    """Counts of one pass: pages processed, created, updated, skipped and
    failed, and the success rate round(100 * (written + skipped) / pages)."""
    o = F.col("outcome")
    summary = outcomes.agg(
        F.count(F.lit(1)).alias("pages_processed"),
        F.count_if(o == "created").alias("tasks_created"),
        F.count_if(o == "updated").alias("tasks_updated"),
        F.count_if(o.isin("skipped", "already_synced", "stale")).alias("pages_skipped"),
        F.count_if(o == "error").alias("errors_count"),
    )
    ok = F.col("tasks_created") + F.col("tasks_updated") + F.col("pages_skipped")
    return summary.withColumn(
        "success_rate",
        F.when(F.col("pages_processed") > 0,
               half_up_percent(ok, F.col("pages_processed"))),
    ).withColumn(
        "alert",
        F.when(F.col("errors_count") == 0, F.lit("none"))
        .when(F.col("errors_count") * 5 > F.col("pages_processed"), F.lit("escalated"))
        .otherwise(F.lit("raised")),
    )


def commit_sync(store: TableStore, result: SyncResult, batch_id: str,
                now: dt.datetime | None = None,
                more: Mapping[str, tuple[DataFrame, DataFrame]] | None = None) -> dict[str, DataFrame]:
    """Write what a pass changed as one batch, the cursor last, and commit.

    New projects and milestones are appended.  Of tasks and links, only the rows
    of merged pages are written, and so are those of ``more`` (rows and changed
    keys by table).  Tables that the store does not have yet are written whole.
    """
    state, pages = result.state, result.merged.select("page_id")
    return store.commit(
        batch_id,
        {"writeback_outbox": result.writeback, "sync_outcomes": result.outcomes, "sync_state": result.cursor},
        now,
        replaced={"tasks": (state.tasks, pages), "task_links": (state.links, pages), **(more or {})},
        appended={"projects": (state.projects, merge.append_rows(state.projects.limit(0), result.new_projects)),
                  "milestones": (state.milestones, merge.append_rows(state.milestones.limit(0), result.new_milestones))})


def current_state(store: TableStore, initial: HierarchyState, pages: DataFrame | None = None) -> HierarchyState:
    """The newest committed tables, falling back to ``initial``.  With ``pages``
    (id), committed tasks and links come with the rows of these pages only."""
    keys = None if pages is None else materialize(pages.select(F.col("id").alias("page_id")).distinct())
    tables = store.read_all(("projects", "milestones", "tasks", "task_links"), keys)

    def pick(name: str, fallback: DataFrame) -> DataFrame:
        found = tables[name]
        if found is None:
            return fallback
        return found if keys is None or name not in KEYS else materialize(found)

    return HierarchyState(
        domains=initial.domains, ventures=initial.ventures,
        projects=pick("projects", initial.projects),
        milestones=pick("milestones", initial.milestones),
        tasks=pick("tasks", initial.tasks),
        links=pick("task_links", initial.links),
    )


def current_cursor(store: TableStore, since: dt.datetime) -> dt.datetime:
    """The committed cursor, or ``since`` before the first batch (a tiny
    one-row read)."""
    cursor = store.read("sync_state")
    if cursor is None:
        return since
    row = cursor.agg(F.max("last_synced_at").alias("c")).first()
    return row["c"] if row and row["c"] is not None else since


def resume_sync(store: TableStore, initial: HierarchyState, versions: DataFrame,
                now: dt.datetime, since: dt.datetime | None = None) -> SyncResult:
    """Run a pass from where the last one stopped and commit it.

    It starts at ``since`` if given, else at the cursor in ``store``, else one
    hour before ``now``; the tables are those that the last pass left, or
    ``initial`` before the first.  ``versions`` is the whole feed so far.

    Tasks and links are written to an empty store before the first pass.  So each
    pass reads and writes just the rows of the pages that it takes."""
    start = since or current_cursor(store, now - dt.timedelta(hours=1))
    if store.commits() is None:
        store.commit("initial", {"tasks": initial.tasks, "task_links": initial.links}, now)
    # One row of each page edited since, archived ones included, tells all that
    # the steps below take from the feed.
    newest = materialize(latest_versions(versions, start, keep_archived=True, columns=("properties",)))
    state = current_state(store, initial, newest)
    result = sync_batch(state, newest, start, now, skip_stale=False)
    commit_sync(store, result, f"pass-{now:%Y%m%dT%H%M%S}", now)
    compact_tables(store)
    return result


def compact_tables(store: TableStore) -> None:
    """Rewrite tables that have been merged into or appended to very often."""
    store.compact("tasks", "task_links", "projects", "milestones")
