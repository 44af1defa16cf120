"""Bulk task ingestion: raw uploaded rows -> staging queue -> hierarchy.

Pending staging rows are processed oldest first in one set-based pass:
bulk-dialect cleaning, venture resolution, creation of missing projects
and milestones, task inserts.  A row whose venture does not resolve is an
error: it creates nothing (parents are only created from rows that passed
validation), keeps its place in the queue and has its attempts counted.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.functions.cleaning import clean_priority, clean_status, match_slot
from taskweave.operators import merge
from taskweave.operators.common import as_timestamp
from taskweave.operators.resolve import resolve_venture_column
from taskweave.plans.sync import HierarchyState
from taskweave.session import materialize
from taskweave.sources.store import TableStore


@dataclass(frozen=True)
class BulkResult:
    state: HierarchyState
    staging: DataFrame
    outcomes: DataFrame
    new_projects: DataFrame
    new_milestones: DataFrame
    new_tasks: DataFrame


def staging_rows(staging: DataFrame, ventures: DataFrame) -> DataFrame:
    """Merge rows from staging rows: bulk-dialect cleaning, processing order
    by (created_at, source_file, line_no, id), venture resolution with an
    ``error`` for unknown ventures."""
    rows = staging.select(
        F.col("id").alias("row_key"),
        F.struct("created_at", "source_file", "line_no", "id").alias("seq"),
        F.lit(None).cast("string").alias("page_id"), F.lit(None).cast("string").alias("hash"),
        "title", "venture", "project", "milestone",
        clean_priority("priority", "bulk").alias("priority"),
        clean_status("status", "bulk").alias("status"),
        "due_date", "focus_date",
        match_slot("focus_slot", "bulk").alias("focus_slot"),
        "assignee",
    )
    return resolve_venture_column(rows, ventures, "venture")


def pending(staging: DataFrame, limit: int | None = None) -> DataFrame:
    """Unprocessed staging rows; with ``limit`` only the oldest ``limit``
    of them (a bounded top-k, not a full sort)."""
    waiting = staging.where(F.col("processed_at").isNull())
    if limit is None:
        return waiting
    return waiting.orderBy("created_at", "source_file", "line_no", "id").limit(limit)


def process_staging(staging: DataFrame, state: HierarchyState, now: dt.datetime | str,
                    limit: int | None = None) -> BulkResult:
    """Process pending staging rows into projects, milestones and tasks.

    Returns the new state, the updated staging table (attempts + 1; success
    sets created_task_id and processed_at and clears the error; failure
    records the error and stays pending) and per-row outcomes
    (bulk_id, task_id, result ``ok`` or ``error: <message>``).
    """
    batch = pending(staging, limit)
    rows = materialize(staging_rows(batch, state.ventures))
    good = rows.where(F.col("error").isNull())

    new_projects, project_keys = merge.ensure_projects(good, state.projects, now)
    with_project = merge.attach_parents(good, project_keys)
    new_milestones, milestone_keys = merge.ensure_milestones(with_project, state.milestones, now)
    new_projects = materialize(new_projects)
    new_milestones = materialize(new_milestones)
    ready = materialize(merge.attach_parents(good, project_keys, milestone_keys))
    # Bulk rows come from no page, so each adds a task and none changes one.
    new_tasks, merged = merge.insert_tasks(state.tasks, ready, now)

    outcomes = rows.select("row_key", "error").join(
        merged.select("row_key", "task_id"), "row_key", "left"
    ).select(
        F.col("row_key").alias("bulk_id"), "task_id",
        F.when(F.col("error").isNull(), F.lit("ok"))
        .otherwise(F.concat(F.lit("error: "), F.col("error"))).alias("result"),
    )
    ts = as_timestamp(now)
    touched = outcomes.select(F.col("bulk_id").alias("id"), F.col("task_id").alias("_task"),
                              F.col("result").alias("_result"))
    ok = F.col("_result") == "ok"
    updated = staging.join(touched, "id", "left").select(*[
        F.when(F.col("_result").isNull(), F.col(c))
        .when(ok, F.col("_task")).otherwise(F.col(c)).alias(c) if c == "created_task_id"
        else F.when(F.col("_result").isNull(), F.col(c))
        .when(ok, ts).otherwise(F.col(c)).alias(c) if c == "processed_at"
        else F.when(F.col("_result").isNull(), F.col(c))
        .otherwise(F.col(c) + 1).cast("int").alias(c) if c == "attempts"
        else F.when(F.col("_result").isNull(), F.col(c))
        .when(ok, F.lit(None).cast("string"))
        .otherwise(F.regexp_replace("_result", "^error: ", "")).alias(c) if c == "error_message"
        else F.col(c)
        for c in staging.columns
    ])
    new_state = replace(
        state,
        projects=merge.append_rows(state.projects, new_projects),
        milestones=merge.append_rows(state.milestones, new_milestones),
        tasks=state.tasks.unionByName(new_tasks),
    )
    return BulkResult(new_state, updated, outcomes, new_projects, new_milestones, new_tasks)


def commit_bulk(store: TableStore, result: BulkResult, batch_id: str,
                now: dt.datetime | None = None) -> dict[str, DataFrame]:
    """Write a bulk pass as one batch: new projects, milestones and tasks are
    appended to their tables, or written with them where the store does not
    have them yet; then follows the staging queue with its updated attempts and
    outcomes."""
    state = result.state
    return store.commit(batch_id, {"bulk_staging": result.staging}, now, appended={
        "projects": (state.projects, merge.append_rows(state.projects.limit(0), result.new_projects)),
        "milestones": (state.milestones, merge.append_rows(state.milestones.limit(0), result.new_milestones)),
        "tasks": (state.tasks, merge.append_rows(state.tasks.limit(0), result.new_tasks))})
