"""Data-quality audits of the hierarchy, returned as finding rows.

Every audit scans whole tables with joins and grouped aggregates:
anti-joins for dangling keys and unused parents, grouped counts for
duplicates and uniqueness, and one union of per-rule findings for the
constraint check.  Findings are DataFrames, so they can be written, joined
to owners or summarised further like any other table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taskweave.functions.vocab import SLOT_EMOJI, SLOTS, STATUSES


def orphans(child: DataFrame, parent: DataFrame, fk: str, parent_key: str = "id",
            child_key: str = "id") -> DataFrame:
    """Child rows whose ``fk`` is NULL (``null_key``) or matches no parent
    (``dangling_key``)."""
    keyed = child.select(F.col(child_key).alias("id"), F.col(fk).alias("fk_value"))
    null_key = keyed.where(F.col("fk_value").isNull()).select(
        "id", F.lit("null_key").alias("issue"), "fk_value")
    parents = parent.select(F.col(parent_key).alias("fk_value"))
    dangling = keyed.where(F.col("fk_value").isNotNull()).join(
        parents, "fk_value", "left_anti").select(
        "id", F.lit("dangling_key").alias("issue"), "fk_value")
    return null_key.unionByName(dangling)


def unused_parents(parent: DataFrame, child: DataFrame, fk: str, parent_key: str = "id",
                   label: str = "name") -> DataFrame:
    """Parent rows that no child refers to."""
    used = child.where(F.col(fk).isNotNull()).select(F.col(fk).alias(parent_key)).distinct()
    return parent.join(used, parent_key, "left_anti").select(
        F.col(parent_key).alias("id"), F.col(label).alias("name"))


def duplicate_names(df: DataFrame, column: str = "name") -> DataFrame:
    """Case-insensitive repeated values: one row per lower-cased value used
    more than once, with ``extra`` = occurrences after the first."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.lower(F.col(column)).alias("name_key"))
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("name_key", (F.col("n") - 1).alias("extra"))
    )


def relationship_profile(child: DataFrame, parent: DataFrame, fk: str,
                         parent_key: str = "id", label: str = "name") -> DataFrame:
    """Per distinct non-NULL key used by the child: how many children use
    it and the parent's name, or ``Unknown(<key>)`` when no parent has it."""
    used = child.where(F.col(fk).isNotNull()).groupBy(F.col(fk).alias("key_value")).agg(
        F.count(F.lit(1)).alias("children"))
    names = parent.select(F.col(parent_key).alias("key_value"), F.col(label).alias("parent_name"))
    return used.join(names, "key_value", "left").select(
        "key_value",
        F.coalesce(F.col("parent_name"),
                   F.concat(F.lit("Unknown("), F.col("key_value"), F.lit(")"))).alias("label"),
        "children",
    )


def relationship_summary(child: DataFrame, parent: DataFrame, fk: str) -> DataFrame:
    """One row: parent count, distinct keys referenced (dangling included)
    and children without a key."""
    parent_count = parent.select(F.count(F.lit(1))).scalar()
    return child.agg(
        F.count_distinct(F.col(fk)).alias("distinct_keys"),
        F.count_if(F.col(fk).isNull()).alias("children_without_key"),
    ).select(parent_count.alias("parent_count"), "distinct_keys", "children_without_key")


def _top_samples(findings: DataFrame, k: int) -> DataFrame:
    """Up to ``k`` items per issue type (the smallest, for determinism);
    the window filter is applied map-side before the shuffle."""
    first = Window.partitionBy("issue_type").orderBy("item")
    return (
        findings.withColumn("r", F.row_number().over(first)).where(F.col("r") <= k)
        .groupBy("issue_type").agg(F.sort_array(F.collect_list("item")).alias("samples"))
    )


def issue_summary(findings: DataFrame, samples: int = 5) -> DataFrame:
    """Per issue type with findings: its count (sum of ``weight``), up to
    ``samples`` example items and how many more there are.

    ``findings`` has columns issue_type, item and weight.
    """
    counts = findings.groupBy("issue_type").agg(F.sum("weight").cast("bigint").alias("count"))
    return (
        counts.where(F.col("count") > 0)
        .join(_top_samples(findings, samples), "issue_type", "left")
        .select("issue_type", "count", "samples",
                F.greatest(F.col("count") - samples, F.lit(0)).cast("bigint").alias("more"))
    )


def hierarchy_findings(tasks: DataFrame, projects: DataFrame,
                       milestones: DataFrame) -> DataFrame:
    """The standard findings over tasks, milestones and projects, as
    (issue_type, item, weight) rows for ``issue_summary``."""
    def tagged(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            F.concat(F.lit(prefix), F.regexp_replace("issue", "_key$", "_project"))
            .alias("issue_type"),
            F.col("id").alias("item"), F.lit(1).cast("bigint").alias("weight"))

    task_orphans = tagged(orphans(tasks, projects, "project_id"), "task_")
    milestone_orphans = tagged(orphans(milestones, projects, "project_id"), "milestone_")
    unused = unused_parents(projects, tasks, "project_id").select(
        F.lit("unused_project").alias("issue_type"), F.col("id").alias("item"),
        F.lit(1).cast("bigint").alias("weight"))
    duplicates = duplicate_names(projects, "name").select(
        F.lit("duplicate_project_name").alias("issue_type"), F.col("name_key").alias("item"),
        F.col("extra").cast("bigint").alias("weight"))
    return (task_orphans.unionByName(milestone_orphans).unionByName(unused)
            .unionByName(duplicates))


def hierarchy_mismatches(tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Tasks whose area differs (NULL-safe, exact) from their project's."""
    project_area = projects.select(F.col("id").alias("project_id"),
                                   F.col("area").alias("project_area"))
    return (
        tasks.select(F.col("id").alias("task_id"), "project_id", F.col("area").alias("task_area"))
        .join(project_area, "project_id", "inner")
        .where(~F.col("task_area").eqNullSafe(F.col("project_area")))
        .select("task_id", "project_id", "task_area", "project_area")
    )


# ------------------------------------------------------------- table shape

# Tables the hierarchy expects and the columns each must have.
EXPECTED_TABLES = {
    "domains": ("id", "slug", "name"),
    "ventures": ("id", "slug", "name", "primary_domain_id"),
    "projects": ("id", "name", "venture_id", "domain_id"),
    "milestones": ("id", "name", "project_id"),
    "tasks": ("id", "title", "project_id", "status", "priority", "focus_date", "focus_slot",
              "page_id"),
    "task_links": ("page_id", "task_id", "external_hash"),
    "focus_slots": ("slot",),
    "sync_state": ("source", "last_synced_at"),
}


def table_profile(spark: SparkSession, tables: Mapping[str, DataFrame | None],
                  expected: Mapping[str, Sequence[str]] = EXPECTED_TABLES) -> DataFrame:
    """Per expected table: whether it exists, its row count (NULL when
    absent) and its missing required columns in the order given.

    ``tables`` maps names to DataFrames, None for an absent table.  Row
    counts run as Spark aggregates; only table names and column lists (the
    schema, not the data) are handled on the driver.
    """
    schema = "table_name string, exists boolean, row_count bigint, missing_columns array<string>"
    parts = []
    for name, required in expected.items():
        df = tables.get(name)
        if df is None:
            parts.append(spark.createDataFrame([(name, False, None, [])], schema))
            continue
        missing = [c for c in required if c not in df.columns]
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), F.lit(True).alias("exists"), "row_count",
            F.array(*[F.lit(c) for c in missing]).cast("array<string>").alias("missing_columns"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


# ------------------------------------------------------------ constraints

STRICT = "strict"
TOLERANT = "tolerant"

# Value lists of the CHECK rules, per vocabulary.
TASK_STATUS = {
    STRICT: STATUSES,
    TOLERANT: ("To Do", "📝 To Do", "In Progress", "🔄 In Progress", "Done", "✅ Done",
               "Completed", "completed", "On Hold", "⏸️ On Hold"),
}
TASK_PRIORITY = {STRICT: ("P0", "P1", "P2", "P3"),
                 TOLERANT: ("P0", "P1", "P2", "P3", "🔴 P0", "🔴 P1", "🟡 P2", "🟢 P3")}
TASK_SLOT = {STRICT: SLOTS,
             TOLERANT: SLOTS + tuple(f"{SLOT_EMOJI[s]} {s}" for s in SLOTS)}
PROJECT_STATUS = {
    STRICT: ("Active", "Complete", "On Hold", "Cancelled", "Planning", "In Progress"),
    TOLERANT: ("Active", "🟡 Active", "Complete", "✅ Complete", "On Hold", "⏸️ On Hold",
               "Cancelled", "❌ Cancelled", "Planning", "📋 Planning", "In Progress",
               "🔄 In Progress"),
}
MILESTONE_STATUS = {STRICT: ("planned", "in_progress", "completed"),
                    TOLERANT: ("planned", "in_progress", "completed")}
MILESTONE_PRIORITY = {STRICT: ("P0", "P1", "P2", "P3"),
                      TOLERANT: ("P0", "P1", "P2", "P3", "🔴 P0", "🟠 P1", "🟡 P2", "🟢 P3")}


@dataclass(frozen=True)
class Rules:
    """Declared constraints of the hierarchy tables."""

    not_null: Mapping[str, Sequence[str]] = field(default_factory=lambda: {
        "domains": ("id", "slug", "name"),
        "ventures": ("id", "slug", "name", "primary_domain_id"),
        "projects": ("id", "name"),
        "milestones": ("id", "name"),
        "tasks": ("id", "title"),
    })
    unique: Mapping[str, Sequence[str]] = field(default_factory=lambda: {
        "domains": ("id", "slug"),
        "ventures": ("id", "slug"),
        "projects": ("id",),
        "milestones": ("id",),
        "tasks": ("id", "page_id"),
    })
    # (table, column) -> (parent table, parent column)
    foreign: Mapping[tuple[str, str], tuple[str, str]] = field(default_factory=lambda: {
        ("ventures", "primary_domain_id"): ("domains", "id"),
        ("projects", "venture_id"): ("ventures", "id"),
        ("projects", "domain_id"): ("domains", "id"),
        ("milestones", "project_id"): ("projects", "id"),
        ("tasks", "domain_id"): ("domains", "id"),
        ("tasks", "venture_id"): ("ventures", "id"),
        ("tasks", "project_id"): ("projects", "id"),
        ("tasks", "milestone_id"): ("milestones", "id"),
    })

    @staticmethod
    def checks(vocabulary: str) -> dict[tuple[str, str], Sequence[str]]:
        return {
            ("tasks", "status"): TASK_STATUS[vocabulary],
            ("tasks", "priority"): TASK_PRIORITY[vocabulary],
            ("tasks", "focus_slot"): TASK_SLOT[vocabulary],
            ("projects", "status"): PROJECT_STATUS[vocabulary],
            ("milestones", "status"): MILESTONE_STATUS[vocabulary],
            ("milestones", "priority"): MILESTONE_PRIORITY[vocabulary],
        }


def _finding(df: DataFrame, table: str, rule_type: str, column: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(rule_type).alias("rule_type"),
        F.lit(column).alias("column_name"), F.col("id").cast("string").alias("row_id"),
        F.col(column).cast("string").alias("value"),
    )


def constraint_violations(tables: Mapping[str, DataFrame], vocabulary: str = STRICT,
                          rules: Rules | None = None) -> DataFrame:
    """Rows breaking a NOT NULL, UNIQUE, CHECK or FOREIGN KEY rule.

    One finding per (row, rule): table_name, rule_type (not_null, unique,
    check, foreign_key), column_name, row_id and the offending value.  As in
    SQL, NULL passes value-list checks, unique keys and foreign keys.
    ``vocabulary`` is ``strict`` (plain spellings) or ``tolerant`` (emoji
    spellings accepted too).
    """
    rules = rules or Rules()
    parts: list[DataFrame] = []
    # Rules judged on one row at a time (NOT NULL, CHECK) are evaluated in
    # one pass per table: each row yields the array of rules it fails,
    # which is then exploded into findings.
    row_rules: dict[str, list[tuple[str, str, Column]]] = {}
    for table, columns in rules.not_null.items():
        for column in columns:
            row_rules.setdefault(table, []).append(
                ("not_null", column, F.col(column).isNull()))
    for (table, column), allowed in Rules.checks(vocabulary).items():
        row_rules.setdefault(table, []).append(
            ("check", column, F.col(column).isNotNull() & ~F.col(column).isin(*allowed)))
    for table, checks in row_rules.items():
        failed = F.array_compact(F.array(*[
            F.when(condition, F.struct(
                F.lit(rule_type).alias("rule_type"), F.lit(column).alias("column_name"),
                F.col(column).cast("string").alias("value")))
            for rule_type, column, condition in checks
        ]))
        parts.append(tables[table].select(
            F.col("id").cast("string").alias("row_id"), F.explode(failed).alias("f")
        ).select(F.lit(table).alias("table_name"), "f.rule_type", "f.column_name", "row_id",
                 "f.value"))
    for table, columns in rules.unique.items():
        for column in columns:
            df = tables[table]
            repeated = (df.where(F.col(column).isNotNull()).groupBy(column).count()
                        .where(F.col("count") > 1).select(column))
            parts.append(_finding(df.join(repeated, column, "left_semi"), table, "unique",
                                  column))
    for (table, column), (parent, parent_column) in rules.foreign.items():
        df = tables[table]
        keys = tables[parent].select(F.col(parent_column).alias(column))
        bad = df.where(F.col(column).isNotNull()).join(keys, column, "left_anti")
        parts.append(_finding(bad, table, "foreign_key", column))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def alias_violations(aliases: DataFrame, domains: DataFrame, ventures: DataFrame) -> DataFrame:
    """Alias rows (source, legacy_area_key, domain_id, venture_id) that break a
    rule of the alias map, one row per rule broken: the key is set
    (``missing_key``) and unique (``duplicate_key``), both references exist
    (``unknown_domain``, ``unknown_venture``) and one of them is set
    (``no_target``)."""
    key, domain, venture = (F.col(c) for c in ("legacy_area_key", "domain_id", "venture_id"))
    repeated = aliases.where(key.isNotNull()).groupBy("legacy_area_key").agg(
        (F.count("*") > 1).alias("_repeated"))
    checked = (
        aliases.join(repeated, "legacy_area_key", "left")
        .join(domains.select(F.col("id").alias("domain_id"), F.lit(True).alias("_domain")).distinct(),
              "domain_id", "left")
        .join(ventures.select(F.col("id").alias("venture_id"), F.lit(True).alias("_venture")).distinct(),
              "venture_id", "left")
    )
    rules = F.array_compact(F.array(
        F.when(key.isNull(), F.lit("missing_key")),
        F.when(F.col("_repeated"), F.lit("duplicate_key")),
        F.when(domain.isNotNull() & F.col("_domain").isNull(), F.lit("unknown_domain")),
        F.when(venture.isNotNull() & F.col("_venture").isNull(), F.lit("unknown_venture")),
        F.when(domain.isNull() & venture.isNull(), F.lit("no_target"))))
    return checked.select(
        "source", "legacy_area_key", "domain_id", "venture_id", F.explode(rules).alias("rule"))
