"""Deleting parts of the hierarchy under its declared delete actions.

Every reference between tables says what happens to a row whose parent goes:
it goes too (``CASCADE``), loses the reference (``SET_NULL``) or blocks the
delete (``RESTRICT``).  Deletes follow the references step by step until no
row is added.  The impact is computed first as counts; the rewritten tables
are produced only when nothing blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.session import materialize

PURGE_ORDER = ("task_links", "tasks", "milestones", "projects", "area_map", "ventures",
               "domains")

CASCADE, SET_NULL, RESTRICT = "cascade", "set null", "restrict"


@dataclass(frozen=True)
class Reference:
    """Rows of ``table`` name a row of ``parent`` in ``column``."""

    table: str
    column: str
    parent: str
    action: str


REFERENCES = (
    Reference("ventures", "primary_domain_id", "domains", CASCADE),
    Reference("projects", "venture_id", "ventures", SET_NULL),
    Reference("projects", "domain_id", "domains", RESTRICT),
    Reference("area_map", "domain_id", "domains", SET_NULL),
    Reference("area_map", "venture_id", "ventures", SET_NULL),
    Reference("milestones", "project_id", "projects", RESTRICT),
    Reference("tasks", "domain_id", "domains", RESTRICT),
    Reference("tasks", "venture_id", "ventures", RESTRICT),
    Reference("tasks", "project_id", "projects", RESTRICT),
    Reference("tasks", "milestone_id", "milestones", RESTRICT),
    Reference("task_links", "task_id", "tasks", CASCADE),
)
#: Key columns of tables whose key is not ``id``.
KEYS = {"area_map": "legacy_area_key", "task_links": "page_id"}


@dataclass(frozen=True)
class PurgePlan:
    report: DataFrame
    refused: bool
    tables: dict[str, DataFrame] | None


def rows_to_delete(tables: Mapping[str, DataFrame], table: str, ids: DataFrame,
                   references: Sequence[Reference] = REFERENCES) -> dict[str, DataFrame]:
    """Keys (``id``) of the rows that go, by table, when those of ``table`` with
    the keys ``ids`` are deleted."""
    known = tables[table].select(F.col(KEYS.get(table, "id")).alias("id"))
    going: dict[str, DataFrame] = {}
    added = {table: materialize(known.join(ids.select("id"), "id", "left_semi").distinct())}
    while added:
        going |= {name: going[name].union(new) if name in going else new for name, new in added.items()}
        found: dict[str, list[DataFrame]] = {}
        for ref in references:
            if ref.action == CASCADE and ref.parent in added and ref.table in tables:
                parents = added[ref.parent].select(F.col("id").alias(ref.column))
                found.setdefault(ref.table, []).append(
                    tables[ref.table].join(parents, ref.column, "left_semi").select(
                        F.col(KEYS.get(ref.table, "id")).alias("id")))
        added = {}
        for name, parts in found.items():
            new = reduce(DataFrame.union, parts).distinct()
            new = materialize(new.join(going[name], "id", "left_anti") if name in going else new)
            if not new.isEmpty():
                added[name] = new
    return going


def delete_rows(tables: Mapping[str, DataFrame], table: str, ids: DataFrame,
                references: Sequence[Reference] = REFERENCES) -> PurgePlan:
    """Plan the delete of the rows of ``table`` whose keys are in ``ids`` (id).

    ``report`` has one row per table of ``tables`` with the rows deleted, those
    that lose a reference and those that block the delete, and ``refused``.
    When refused, deleted and nulled are 0 everywhere and no tables are returned.
    Rows that go themselves never block.  Only these counts reach the driver; tables
    without a change are returned as they were given.
    """
    going = rows_to_delete(tables, table, ids, references)
    rows, hits = {}, {}
    for name, df in tables.items():
        marks = [("gone", KEYS.get(name, "id"), name)] if name in going else []
        marks += [(r.column, r.column, r.parent) for r in references if r.table == name and r.parent in going]
        rows[name] = df.select(F.struct("*").alias("row"))
        for mark, column, parent in marks:
            keys = going[parent].select(F.col("id").alias("key"), F.lit(True).alias(f"hit_{mark}"))
            rows[name] = rows[name].join(keys, F.col(f"row.{column}") == F.col("key"), "left").drop("key")
        hits[name] = {mark for mark, _, _ in marks}

    def hit(name: str, *actions: str) -> Column:
        """Whether a row that stays names a deleted one under one of the actions."""
        columns = [r.column for r in references if r.table == name and r.action in actions and r.column in hits[name]]
        named = [F.coalesce(f"hit_{c}", F.lit(False)) for c in columns]
        return reduce(Column.__or__, named, F.lit(False)) & ~gone(name)

    def gone(name: str) -> Column:
        return F.coalesce("hit_gone", F.lit(False)) if "gone" in hits[name] else F.lit(False)

    counts = materialize(reduce(DataFrame.union, [
        rows[name].agg(F.count_if(gone(name)).alias("deleted"), F.count_if(hit(name, SET_NULL)).alias("nulled"),
                       F.count_if(hit(name, RESTRICT)).alias("blockers")).select(
            F.lit(name).alias("table_name"), "deleted", "nulled", "blockers") for name in tables]))
    found = counts.collect()
    refused = any(r.blockers for r in found)
    done = F.lit(0 if refused else 1)
    report = counts.select("table_name", (F.col("deleted") * done).alias("deleted"),
                           (F.col("nulled") * done).alias("nulled"), "blockers", F.lit(refused).alias("refused"))
    if refused:
        return PurgePlan(report, True, None)
    changed = {r.table_name for r in found if r.deleted or r.nulled}
    # Nothing blocks, so every reference that was hit is one to clear.
    return PurgePlan(report, False, {
        name: rows[name].where(~gone(name)).select(*[
            F.when(F.col(f"hit_{c}").isNull(), F.col(f"row.{c}")).alias(c) if c in hits[name]
            else F.col(f"row.{c}") for c in df.columns]) if name in changed else df
        for name, df in tables.items()})


def purge_domain(tables: Mapping[str, DataFrame], slug: str) -> PurgePlan:
    """Plan the delete of the domain with ``slug`` and what goes with it."""
    return delete_rows(tables, "domains", tables["domains"].where(F.col("slug") == slug))


def clean_slate(tables: dict[str, DataFrame], order=PURGE_ORDER) -> tuple[DataFrame, dict]:
    """Full purge, children first, and the cursor dropped.

    Returns the report (table_name, rows_before, rows_left) and the empty
    tables, which keep their schemas so later loads can append to them.
    """
    emptied = {name: tables[name].limit(0) for name in order if name in tables}
    parts = [
        tables[name].agg(F.count(F.lit(1)).alias("rows_before")).select(
            F.lit(name).alias("table_name"), "rows_before")
        for name in order if name in tables
    ]
    before = parts[0]
    for part in parts[1:]:
        before = before.unionByName(part)
    left_parts = [
        emptied[name].agg(F.count(F.lit(1)).alias("rows_left")).select(
            F.lit(name).alias("table_name"), "rows_left")
        for name in emptied
    ]
    left = left_parts[0]
    for part in left_parts[1:]:
        left = left.unionByName(part)
    emptied["sync_state"] = None
    return before.join(left, "table_name"), emptied
