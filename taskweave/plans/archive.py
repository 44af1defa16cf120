"""Taking finished and repeated projects out of the live tables.

Both plans return the changed tables beside a report of what happened to which
row.  Writing them through one commit of a ``TableStore`` leaves the live tables
as they are until everything, the archive included, is written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taskweave.functions.vocab import PROJECT_COMPLETE_STATUSES
from taskweave.sources.store import TableStore

#: Tables whose rows belong to a project.
OWNED = ("milestones", "tasks", "finance_entries")


@dataclass(frozen=True)
class ArchivePlan:
    report: DataFrame
    archived: dict[str, DataFrame]
    live: dict[str, DataFrame]


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def _join(df: DataFrame, keys: DataFrame, column: str, how: str) -> DataFrame:
    """``df`` joined with ``keys`` on ``column``.  Rows without a value match
    nothing; they are spread by their first column, so that they do not all meet
    in one task."""
    spread = F.when(F.col(column).isNull(), F.xxhash64(df.columns[0]))
    wanted = keys.select(F.struct(column, F.lit(None).cast("bigint").alias("spread")).alias("_key"),
                         *[c for c in keys.columns if c != column])
    return df.withColumn("_key", F.struct(column, spread.alias("spread"))).join(wanted, "_key", how).drop("_key")


def archive_projects(tables: Mapping[str, DataFrame],
                     complete: Sequence[str] = PROJECT_COMPLETE_STATUSES) -> ArchivePlan:
    """Split projects, milestones, tasks, task_links and finance_entries into
    the rows of completed projects and the others.

    A live task under an archived milestone loses its milestone.  The report has
    table_name, row_id (the row's first column), project_id and action
    (archived or detached).
    """
    is_done = F.coalesce(F.col("status").isin(*complete), F.lit(False))
    archived = {"projects": tables["projects"].where(is_done)}
    live = {"projects": tables["projects"].where(~is_done)}
    gone = archived["projects"].select(F.col("id").alias("project_id")).distinct()
    for name in OWNED:
        archived[name] = _join(tables[name], gone, "project_id", "left_semi")
        live[name] = _join(tables[name], gone, "project_id", "left_anti")

    owner = archived["tasks"].groupBy(F.col("id").alias("task_id")).agg(F.min("project_id").alias("project_id"))
    links = tables["task_links"]
    archived["task_links"] = links.join(owner, "task_id", "left_semi").select(links.columns)
    live["task_links"] = links.join(owner, "task_id", "left_anti").select(links.columns)

    milestones = archived["milestones"].groupBy(F.col("id").alias("milestone_id")).agg(
        F.min("project_id").alias("_archived"))
    tasks = _join(live["tasks"], milestones, "milestone_id", "left")
    detached = tasks.where(F.col("_archived").isNotNull()).select("id", F.col("_archived").alias("project_id"))
    live["tasks"] = tasks.withColumn("milestone_id", F.when(F.col("_archived").isNull(), F.col("milestone_id"))).select(
        live["tasks"].columns)

    def told(df: DataFrame, name: str, project: str = "project_id", action: str = "archived") -> DataFrame:
        return df.select(F.lit(name).alias("table_name"), F.col(df.columns[0]).cast("string").alias("row_id"),
                         F.col(project).alias("project_id"), F.lit(action).alias("action"))

    report = _union([
        told(archived["projects"], "projects", "id"), *[told(archived[name], name) for name in OWNED],
        told(links.join(owner, "task_id").select(links.columns[0], "project_id"), "task_links"),
        told(detached, "tasks", action="detached")])
    return ArchivePlan(report, archived, live)


def commit_archive(store: TableStore, batch_id: str, plan: ArchivePlan, now: dt.datetime | None = None) -> None:
    """Append the archived rows to the tables ``archived_<name>`` and write the
    live tables without them, as one batch."""
    store.commit(batch_id, plan.live, now, appended={
        f"archived_{name}": (rows, rows) for name, rows in plan.archived.items()})


def _replaced(df: DataFrame, parent: str) -> DataFrame:
    """(id, kept_id) of the rows that repeat another one of the same parent and
    name; the earliest, then the one of lowest id, is kept."""
    named = df.where(F.col(parent).isNotNull() & F.col("name").isNotNull()).select(
        "id", F.col(parent).alias("parent"), F.lower(F.trim("name")).alias("label"), "created_at")
    first = F.min(F.struct(F.col("created_at").isNull(), "created_at", "id"))["id"]
    kept = named.groupBy("parent", "label").agg(first.alias("kept_id"), F.count("*").alias("rows")).where("rows > 1")
    return named.join(kept, ["parent", "label"]).where("id != kept_id").select("id", "kept_id").distinct()


def _redirect(df: DataFrame, column: str, replaced: DataFrame) -> DataFrame:
    """``df`` with ``column`` pointing to the rows that were kept."""
    new = replaced.select(F.col("id").alias(column), F.col("kept_id").alias("_kept"))
    return _join(df, new, column, "left").withColumn(column, F.coalesce("_kept", column)).select(df.columns)


def merge_duplicates(tables: Mapping[str, DataFrame]) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Merge projects of the same venture and name, then milestones of the same
    project and name.

    Returns the report (table_name, id, kept_id, tasks_moved) and the new
    projects, milestones, tasks and finance_entries.
    """
    new = {name: tables[name] for name in ("projects", *OWNED)}
    reports = []
    for name, parent, key, children in (
            ("projects", "venture_id", "project_id", OWNED), ("milestones", "project_id", "milestone_id", ("tasks",))):
        replaced = _replaced(new[name], parent)
        used = tables["tasks"].groupBy(F.col(key).alias("id")).agg(F.count("*").alias("moved"))
        reports.append(replaced.join(used, "id", "left").select(
            F.lit(name).alias("table_name"), "id", "kept_id",
            F.coalesce("moved", F.lit(0)).cast("bigint").alias("tasks_moved")))
        new[name] = new[name].join(replaced, "id", "left_anti").select(new[name].columns)
        for child in children:
            new[child] = _redirect(new[child], key, replaced)
    return _union(reports), new
