"""Moving pages of the older layout into the current hierarchy.

Such pages carry one free area text instead of a domain and a venture.  Pages
whose area is known become tasks; the others are kept apart with the reason.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.functions.dates import parse_day_text
from taskweave.operators import capture, maintenance, merge
from taskweave.operators.common import as_timestamp
from taskweave.operators.resolve import resolve_area
from taskweave.sources.change_feed import latest_versions
from taskweave.sources.store import TableStore

#: What a page has only once it is migrated.
TASK_FIELDS = ("domain_id", "venture_id", "priority", "status", "focus_slot", "due_date", "focus_date")


def migrate_pages(versions: DataFrame, area_map: DataFrame, domains: DataFrame, ventures: DataFrame) -> DataFrame:
    """The current version of each page with its outcome: page_id, title, area,
    outcome, ``TASK_FIELDS``, assignee, hash and reason.

    The outcome is ``no_area``, ``failed`` (with the reason ``unknown_area`` or
    ``bad_date``) or ``migrated``; only migrated pages have task fields.
    Archived pages are left out.
    """
    pages = latest_versions(versions, "1970-01-01", columns=("properties",)).withColumn(
        "hash", capture.legacy_fingerprint_column())
    flat = maintenance.standardize_tasks(capture.flatten_legacy_pages(pages, keep=("id", "hash")))
    areas = resolve_area(flat, area_map, domains, ventures).select(
        "area", "domain_id", "venture_id", F.lit(True).alias("known"))
    (due, due_good), (focus, focus_good) = (parse_day_text(F.col(c)) for c in ("due_date", "focus_date"))
    reason = F.when(F.col("area").isNull(), F.lit("no_area")).when(
        F.col("known").isNull(), F.lit("unknown_area")).when(~(due_good & focus_good), F.lit("bad_date"))
    routed = flat.join(areas, "area", "left").withColumns(
        {"reason": reason, "due_date": due, "focus_date": focus})
    migrated = F.col("reason").isNull()
    return routed.select(
        F.col("id").alias("page_id"), "title", "area",
        F.when(migrated, F.lit("migrated")).when(F.col("area").isNull(), F.lit("no_area"))
        .otherwise(F.lit("failed")).alias("outcome"),
        *[F.when(migrated, F.col(c)).alias(c) for c in TASK_FIELDS], "assignee", "hash", "reason")


def commit_migration(store: TableStore, batch_id: str, pages: DataFrame, tasks: DataFrame,
                     now: dt.datetime | str) -> dict[str, DataFrame]:
    """Add the migrated pages to the tasks table, and write the others to the
    table ``legacy_rejects``, as one batch.  Pages that already have a task in
    ``tasks`` add none."""
    stamp = as_timestamp(now)
    new = pages.where("outcome = 'migrated'").join(
        tasks.select("page_id"), "page_id", "left_anti").select(
        merge.stable_id("task", F.col("page_id")).alias("id"), "title", "page_id", "area", *TASK_FIELDS,
        "assignee", F.col("hash").alias("external_hash"), stamp.alias("created_at"), stamp.alias("updated_at"))
    rejects = pages.where("outcome != 'migrated'").select("page_id", "title", "area", "reason")
    added = merge.append_rows(tasks.limit(0), new)
    return store.commit(batch_id, {"legacy_rejects": rejects}, appended={"tasks": (tasks.unionByName(added), added)})
