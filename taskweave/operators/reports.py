"""Planning and progress reports over the task hierarchy.

Each report is a pure function of DataFrames.  Child tables are aggregated
by their parent key *before* any join, so the large tasks table is reduced
to one row per parent in a partial (map-side) + final aggregate, and joins
only ever meet one row per key.  Parent tables (domains, ventures) are tiny
and are broadcast by the optimizer on its own size estimate; nothing here
forces a broadcast of a table that grows with the data.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave.functions.cleaning import rank_priority
from taskweave.functions.vocab import (
    BLOCKING_EXCLUDED_STATUSES,
    BUSINESS_DOMAINS,
    DONE_STATUSES,
    P1_FORMS,
    P2_FORMS,
    P3_FORMS,
    PROJECT_COMPLETE_STATUSES,
    SLOTS,
)
from taskweave.operators.common import (
    DateLike,
    as_date,
    count_where,
    half_up_percent,
    is_done,
    is_open,
    name_lookup,
)

AS_OF = dt.date(2025, 1, 15)


def _task_counts(tasks: DataFrame, key: str, prefix: str = "") -> DataFrame:
    """Per ``key``: task count, finished tasks and P1-P3 counts."""
    status, priority = F.col("status"), F.col("priority")
    return (
        tasks.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias(f"{prefix}task_count"),
            count_where(is_done(status)).alias("completed_tasks"),
            count_where(priority.isin(*P1_FORMS)).alias("p1_tasks"),
            count_where(priority.isin(*P2_FORMS)).alias("p2_tasks"),
            count_where(priority.isin(*P3_FORMS)).alias("p3_tasks"),
        )
    )


def _zero(*names: str) -> dict[str, int]:
    return {n: 0 for n in names}


def domain_overview(domains: DataFrame, ventures: DataFrame, projects: DataFrame,
                    tasks: DataFrame) -> DataFrame:
    """Per domain, empty ones included: venture, project and task counts,
    finished tasks and P1-P3 tasks.  Each child attaches through its own
    domain column."""
    venture_counts = (
        ventures.groupBy(F.col("primary_domain_id").alias("domain_id"))
        .agg(F.count(F.lit(1)).alias("venture_count"))
    )
    project_counts = (
        projects.where(F.col("domain_id").isNotNull())
        .groupBy("domain_id").agg(F.count(F.lit(1)).alias("project_count"))
    )
    task_counts = _task_counts(tasks, "domain_id")
    counts = ["venture_count", "project_count", "task_count", "completed_tasks",
              "p1_tasks", "p2_tasks", "p3_tasks"]
    return (
        domains.select(
            F.col("id").alias("domain_id"), F.col("name").alias("domain_name"),
            F.col("slug").alias("domain_slug"), F.col("is_active").alias("active"),
        )
        .join(venture_counts, "domain_id", "left")
        .join(project_counts, "domain_id", "left")
        .join(task_counts, "domain_id", "left")
        .fillna(_zero(*counts))
        .select("domain_id", "domain_name", "domain_slug", *counts, "active")
    )


def venture_overview(ventures: DataFrame, domains: DataFrame, projects: DataFrame,
                     tasks: DataFrame) -> DataFrame:
    """Per venture: its domain's name, project count and task counts."""
    project_counts = (
        projects.where(F.col("venture_id").isNotNull())
        .groupBy("venture_id").agg(F.count(F.lit(1)).alias("project_count"))
    )
    task_counts = _task_counts(tasks, "venture_id")
    counts = ["project_count", "task_count", "completed_tasks", "p1_tasks", "p2_tasks",
              "p3_tasks"]
    return (
        ventures.select(
            F.col("id").alias("venture_id"), F.col("name").alias("venture_name"),
            F.col("slug").alias("venture_slug"), F.col("primary_domain_id").alias("domain_id"),
            F.col("is_active").alias("active"),
        )
        .join(name_lookup(domains, "domain_id", "domain_name"), "domain_id", "left")
        .join(project_counts, "venture_id", "left")
        .join(task_counts, "venture_id", "left")
        .fillna(_zero(*counts))
        .select("venture_id", "venture_name", "venture_slug", "domain_name", *counts, "active")
    )


def project_progress(projects: DataFrame, ventures: DataFrame, domains: DataFrame,
                     tasks: DataFrame) -> DataFrame:
    """Per project: task completion percentage, money columns and ROI on budget.

    completion = round_half_up(100 * done / total), 0 without tasks.
    roi = round_half_up(100 * (revenue - spent) / budget) when budget and
    revenue are both positive (NULL when spent is NULL), otherwise 0.
    """
    counts = (
        tasks.where(F.col("project_id").isNotNull())
        .groupBy(F.col("project_id").alias("id"))
        .agg(
            F.count(F.lit(1)).alias("total_tasks"),
            count_where(is_done(F.col("status"))).alias("completed_tasks"),
        )
    )
    budget, spent, revenue = F.col("budget"), F.col("budget_spent"), F.col("revenue_generated")
    total, done = F.col("total_tasks"), F.col("completed_tasks")
    return (
        projects.join(name_lookup(ventures, "venture_id", "venture_name"), "venture_id", "left")
        .join(name_lookup(domains, "domain_id", "domain_name"), "domain_id", "left")
        .join(counts, "id", "left")
        .fillna({"total_tasks": 0, "completed_tasks": 0})
        .select(
            "id", F.col("name").alias("project_name"), "venture_name", "domain_name",
            "status", "priority", "start_date", "target_date",
            total.alias("total_tasks"), done.alias("completed_tasks"),
            F.when(total > 0, half_up_percent(done, total)).otherwise(F.lit(0).cast("bigint"))
            .alias("completion_percentage"),
            budget, spent, revenue,
            F.when((budget > 0) & (revenue > 0), half_up_percent(revenue - spent, budget))
            .otherwise(F.lit(0).cast("bigint")).alias("roi_percentage"),
        )
    )


def project_status(progress: DataFrame, as_of: DateLike = AS_OF,
                   complete: Sequence[str] = PROJECT_COMPLETE_STATUSES) -> DataFrame:
    """Project progress with a health verdict (first match wins):
    completed, overdue, on_track (>= 75%), at_risk (>= 50%), behind."""
    pct = F.col("completion_percentage")
    health = (
        F.when(F.col("status").isin(*complete), F.lit("completed"))
        .when(F.col("target_date") < as_date(as_of), F.lit("overdue"))
        .when(pct >= 75, F.lit("on_track"))
        .when(pct >= 50, F.lit("at_risk"))
        .otherwise(F.lit("behind"))
    )
    return progress.withColumn("health_status", health)


def domain_finance_totals(domains: DataFrame, projects: DataFrame) -> DataFrame:
    """Per domain: project count and summed budget, spend, revenue and net
    profit.  Net profit is taken before NULL sums become 0, so it is 0 when
    either sum is NULL."""
    sums = projects.where(F.col("domain_id").isNotNull()).groupBy("domain_id").agg(
        F.count(F.lit(1)).alias("project_count"),
        F.sum("budget").alias("b"), F.sum("budget_spent").alias("s"),
        F.sum("revenue_generated").alias("r"),
    )
    money = "decimal(28,2)"
    zero = F.lit(0).cast(money)
    return (
        domains.select(F.col("id").alias("domain_id"), F.col("name").alias("domain_name"))
        .join(sums, "domain_id", "left")
        .select(
            "domain_id", "domain_name",
            F.coalesce(F.col("project_count"), F.lit(0).cast("bigint")).alias("project_count"),
            F.coalesce(F.col("b").cast(money), zero).alias("total_budget"),
            F.coalesce(F.col("s").cast(money), zero).alias("total_spent"),
            F.coalesce(F.col("r").cast(money), zero).alias("total_revenue"),
            F.coalesce((F.col("r") - F.col("s")).cast(money), zero).alias("net_profit"),
        )
    )


def finance_roi(totals: DataFrame) -> DataFrame:
    """Domain totals plus ROI on spend and a performance label, by net profit
    descending."""
    net, spent = F.col("net_profit"), F.col("total_spent")
    label = (
        F.when(net > 10000, F.lit("🟢 High Performer"))
        .when(net > 0, F.lit("🟡 Profitable"))
        .when(net == 0, F.lit("⚪ Break Even"))
        .otherwise(F.lit("🔴 Loss Making"))
    )
    return (
        totals.withColumn(
            "roi_percentage",
            F.when(spent > 0, half_up_percent(net, spent)).otherwise(F.lit(0).cast("bigint")),
        )
        .withColumn("performance_status", label)
        .orderBy(F.desc("net_profit"), "domain_id")
    )


def slot_spine(spark: SparkSession, slots: Sequence[str] = SLOTS) -> DataFrame:
    """The day's slots with their 1-based day order."""
    return spark.createDataFrame(
        [(s, i + 1) for i, s in enumerate(slots)], "slot string, slot_order int"
    )


def today_time_blocks(tasks: DataFrame, ventures: DataFrame, as_of: DateLike = AS_OF,
                      slots: Sequence[str] = SLOTS) -> DataFrame:
    """Every slot of the day with today's open tasks: a count and a
    "title (venture)" listing ordered by priority text (NULLs last), title
    and id.  Tasks without a venture are counted but not listed."""
    spark = tasks.sparkSession
    todays = (
        tasks.where(
            (F.col("focus_date") == as_date(as_of)) & is_open(F.col("status"))
            & F.col("focus_slot").isin(*slots)
        )
        .join(name_lookup(ventures, "venture_id", "venture_name"), "venture_id", "left")
    )
    entry = F.when(
        F.col("venture_name").isNotNull(),
        F.struct(
            F.col("priority").isNull().alias("no_priority"), F.col("priority"),
            F.col("title"), F.col("id"),
            F.concat(F.col("title"), F.lit(" ("), F.col("venture_name"), F.lit(")")).alias("text"),
        ),
    )
    per_slot = todays.groupBy(F.col("focus_slot").alias("slot")).agg(
        F.count(F.lit(1)).alias("task_count"),
        F.sort_array(F.collect_list(entry)).alias("entries"),
    )
    listing = F.when(
        F.size("entries") > 0,
        F.array_join(F.transform("entries", lambda e: e["text"]), ", "),
    )
    return (
        slot_spine(spark, slots).join(per_slot, "slot", "left")
        .select(
            "slot", "slot_order",
            F.coalesce(F.col("task_count"), F.lit(0).cast("bigint")).alias("task_count"),
            listing.alias("tasks"),
        )
        .orderBy("slot_order")
    )


def week_ahead(tasks: DataFrame, as_of: DateLike = AS_OF, days: int = 7) -> DataFrame:
    """Seven rows, as_of to as_of + 6, with open task counts by focus day."""
    spark = tasks.sparkSession
    start = as_date(as_of)
    spine = spark.range(days).select(F.date_add(start, F.col("id").cast("int")).alias("date"))
    priority = F.col("priority")
    daily = (
        tasks.where(
            is_open(F.col("status"))
            & F.col("focus_date").between(start, F.date_add(start, days - 1))
        )
        .groupBy(F.col("focus_date").alias("date"))
        .agg(
            F.count(F.lit(1)).alias("task_count"),
            count_where(priority.isin(*P1_FORMS)).alias("p1_count"),
            count_where(priority.isin(*P2_FORMS)).alias("p2_count"),
            count_where(priority.isin(*P3_FORMS)).alias("p3_count"),
        )
    )
    counts = ["task_count", "p1_count", "p2_count", "p3_count"]
    return (
        spine.join(daily, "date", "left")
        .fillna(_zero(*counts))
        .select("date", F.rpad(F.date_format("date", "EEEE"), 9, " ").alias("day_name"), *counts)
        .orderBy("date")
    )


def _with_parent_names(tasks: DataFrame, domains: DataFrame | None = None,
                       ventures: DataFrame | None = None, projects: DataFrame | None = None,
                       milestones: DataFrame | None = None) -> DataFrame:
    """Attach parent names through the task's own id columns (NULL when
    missing or dangling)."""
    out = tasks
    if domains is not None:
        out = out.join(name_lookup(domains, "domain_id", "domain"), "domain_id", "left")
    if ventures is not None:
        out = out.join(name_lookup(ventures, "venture_id", "venture"), "venture_id", "left")
    if projects is not None:
        out = out.join(name_lookup(projects, "project_id", "project"), "project_id", "left")
    if milestones is not None:
        out = out.join(name_lookup(milestones, "milestone_id", "milestone"), "milestone_id",
                       "left")
    return out


def focus_today(tasks: DataFrame, domains: DataFrame, ventures: DataFrame,
                projects: DataFrame, milestones: DataFrame, as_of: DateLike = AS_OF,
                business: Sequence[str] = BUSINESS_DOMAINS,
                done: Sequence[str] = DONE_STATUSES) -> DataFrame:
    """Tasks focused for ``as_of`` that are not finished (NULL and on-hold
    statuses stay), with parent names and a business / personal category.
    Ordered by priority rank, then slot text."""
    status = F.col("status")
    todays = tasks.where(
        (F.col("focus_date") == as_date(as_of)) & (status.isNull() | ~status.isin(*done))
    )
    named = _with_parent_names(todays, domains, ventures, projects, milestones)
    category = F.when(F.col("domain").isin(*business), F.lit("business")).otherwise(
        F.lit("personal"))
    return (
        named.select(
            "id", "title", "domain", "venture", "project", "milestone", "priority", "status",
            "focus_slot", "due_date", "assignee", category.alias("category"),
        )
        .orderBy(rank_priority("priority"), F.asc_nulls_last("focus_slot"), "id")
    )


def focus_by_category(focus: DataFrame, category: str = "personal") -> DataFrame:
    """Today's focus list restricted to one category."""
    return focus.where(F.col("category") == category).select(
        "id", "title", "priority", "status", "category")


def daily_schedule(tasks: DataFrame, ventures: DataFrame, domains: DataFrame,
                   projects: DataFrame, as_of: DateLike = AS_OF, days: int = 8) -> DataFrame:
    """Open tasks focused in the eight days from ``as_of`` (both ends
    included), ordered by date, slot and priority text."""
    start = as_date(as_of)
    window = tasks.where(
        is_open(F.col("status"))
        & F.col("focus_date").between(start, F.date_add(start, days - 1))
    )
    named = _with_parent_names(window, domains, ventures, projects)
    return named.select(
        "id", "title", "venture", "domain", "project", "priority", "status", "focus_date",
        "focus_slot", "due_date", "assignee",
    ).orderBy("focus_date", F.asc_nulls_last("focus_slot"), F.asc_nulls_last("priority"), "id")


def needs_scheduling(tasks: DataFrame, ventures: DataFrame, domains: DataFrame,
                     projects: DataFrame, as_of: DateLike = AS_OF) -> DataFrame:
    """Open tasks with no focus date and an urgency bucket from the due date, in no
    particular order."""
    start = as_date(as_of)
    due = F.col("due_date")
    urgency = (
        F.when(due < start, F.lit("overdue"))
        .when(due == start, F.lit("today"))
        .when(due <= F.date_add(start, 7), F.lit("this_week"))
        .otherwise(F.lit("future"))
    )
    unscheduled = tasks.where(is_open(F.col("status")) & F.col("focus_date").isNull())
    named = _with_parent_names(unscheduled, domains, ventures, projects)
    return named.select(
        "id", "title", "venture", "domain", "project", "priority", "status", "due_date",
        "created_at", urgency.alias("urgency"),
    )


def needs_time_blocking(tasks: DataFrame, ventures: DataFrame, domains: DataFrame,
                        projects: DataFrame,
                        excluded: Sequence[str] = BLOCKING_EXCLUDED_STATUSES) -> DataFrame:
    """Tasks with a focus date but no slot, except those whose status is one
    of the emoji done / on-hold spellings, in no particular order."""
    status = F.col("status")
    pending = tasks.where(
        F.col("focus_date").isNotNull() & F.col("focus_slot").isNull()
        & status.isNotNull() & ~status.isin(*excluded)
    )
    named = _with_parent_names(pending, domains, ventures, projects)
    return named.select(
        "id", "title", "venture", "domain", "project", "priority", "status", "focus_date",
        "due_date",
    )


def recent_tasks(tasks: DataFrame, projects: DataFrame, ventures: DataFrame,
                 milestones: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest tasks with project, brand and milestone labels.

    The top-k is taken first (a bounded per-partition heap, no full sort),
    so the joins only see ``k`` rows.
    """
    newest = tasks.orderBy(F.desc("created_at"), F.asc("id")).limit(k)
    project_names = projects.select(
        F.col("id").alias("project_id"), F.col("name").alias("project_name"),
        F.col("venture_id").alias("project_venture_id"))
    labelled = (
        newest.join(project_names, "project_id", "left")
        .join(ventures.select(F.col("id").alias("project_venture_id"),
                              F.col("name").alias("brand_name")),
              "project_venture_id", "left")
        .join(name_lookup(milestones, "milestone_id", "milestone_name"), "milestone_id", "left")
    )
    return labelled.select(
        "id", "title", "created_at",
        F.coalesce("project_name", F.lit("No project")).alias("project"),
        F.coalesce("brand_name", F.lit("Unassigned")).alias("brand"),
        F.coalesce("milestone_name", F.lit("No milestone")).alias("milestone"),
    ).orderBy(F.desc("created_at"), F.asc("id"))


def system_inventory(domains: DataFrame, ventures: DataFrame, projects: DataFrame,
                     milestones: DataFrame, tasks: DataFrame) -> DataFrame:
    """Row and active counts for the five hierarchy tables."""
    def summary(df: DataFrame, name: str, active) -> DataFrame:
        return df.agg(
            F.count(F.lit(1)).alias("count"), count_where(active).alias("active_count")
        ).select(F.lit(name).alias("entity_type"), "count", "active_count")

    parts = [
        summary(domains, "domains", F.col("is_active")),
        summary(ventures, "ventures", F.col("is_active")),
        summary(projects, "projects", F.col("status") == "Active"),
        summary(milestones, "milestones", F.col("status").isin("in_progress", "planned")),
        summary(tasks, "tasks", is_open(F.col("status"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
