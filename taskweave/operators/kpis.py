"""Area, ledger and weekly KPI reports.

Like the planning reports, each one aggregates the large tables first
(partial + final aggregation, so a hot area or project is combined
map-side) and joins the small dimensions afterwards.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.functions.cleaning import clean_priority, clean_status, drop_emoji_prefix
from taskweave.functions.vocab import BUSINESS_DOMAINS, P1_FORMS, SLOTS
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
MONEY = "decimal(28,2)"


def ledger_totals(entries: DataFrame, projects: DataFrame) -> DataFrame:
    """Per project id of the ledger (NULL included): budget, expense and
    revenue totals, last activity and return on expense.

    Entry types are compared lower-cased and trimmed; other types count
    only towards last activity.  ROI = round_half_up(100 * (revenue -
    expense) / expense), NULL when expense is 0.
    """
    kind = F.lower(F.trim(F.col("entry_type")))

    def total(name: str) -> Column:
        summed = F.sum(F.when(kind == name, F.col("amount")))
        return F.coalesce(summed.cast(MONEY), F.lit(0).cast(MONEY)).alias(name)

    sums = entries.groupBy("project_id").agg(
        total("budget"), total("expense"), total("revenue"),
        F.max("occurred_on").alias("last_activity"),
    )
    expense, revenue = F.col("expense"), F.col("revenue")
    return sums.join(name_lookup(projects, "project_id", "project_name"), "project_id", "left").select(
        "project_id", "project_name", "budget", "expense", "revenue", "last_activity",
        F.when(expense != 0, half_up_percent(revenue - expense, expense)).alias("roi_percentage"),
    )


def day_slot_grid(spark, as_of: DateLike = AS_OF, days: int = 7,
                  slots: Sequence[str] = SLOTS) -> DataFrame:
    """Every (date, slot) of ``days`` days from ``as_of``, generated from a
    range rather than a cross join."""
    n = len(slots)
    return spark.range(days * n).select(
        F.date_add(as_date(as_of), (F.col("id") / n).cast("int")).alias("date"),
        F.element_at(F.array(*[F.lit(s) for s in slots]), (F.col("id") % n + 1).cast("int"))
        .alias("slot"),
    )


def time_block_utilization(tasks: DataFrame, as_of: DateLike = AS_OF, capacity: int = 3,
                           days: int = 7, slots: Sequence[str] = SLOTS) -> DataFrame:
    """Open tasks per day and slot for the coming week, zero-filled, flagged
    when above ``capacity``.  A stored slot counts after losing one leading
    emoji and the space after it, and must then equal the slot exactly."""
    start = as_date(as_of)
    counts = (
        tasks.where(
            is_open(F.col("status"))
            & F.col("focus_date").between(start, F.date_add(start, days - 1))
        )
        .select(F.col("focus_date").alias("date"), drop_emoji_prefix("focus_slot").alias("slot"))
        .where(F.col("slot").isin(*slots))
        .groupBy("date", "slot").agg(F.count(F.lit(1)).alias("task_count"))
    )
    grid = day_slot_grid(tasks.sparkSession, as_of, days, slots)
    return grid.join(counts, ["date", "slot"], "left").select(
        "date", "slot",
        F.coalesce(F.col("task_count"), F.lit(0).cast("bigint")).alias("task_count"),
        (F.coalesce(F.col("task_count"), F.lit(0)) > capacity).alias("overloaded"),
    )


def _area_key() -> Column:
    return F.lower(F.trim(F.col("area")))


def area_task_distribution(tasks: DataFrame, areas: DataFrame,
                           as_of: DateLike = AS_OF) -> DataFrame:
    """Per area (lower-cased, trimmed; NULL is a group): priority counts by
    the unify dialect, status counts by the migration dialect and tasks
    focused for ``as_of``, with the area's type from the legacy areas."""
    priority = clean_priority("priority", "unify")
    status = clean_status("status", "migration")
    counts = tasks.groupBy(_area_key().alias("area")).agg(
        F.count(F.lit(1)).alias("task_count"),
        *[count_where(priority == p).alias(p.lower()) for p in ("P0", "P1", "P2", "P3")],
        count_where(status == "To Do").alias("todo"),
        count_where(status == "In Progress").alias("in_progress"),
        count_where(status == "Done").alias("done"),
        count_where(status == "On Hold").alias("on_hold"),
        count_where(F.col("focus_date") == as_date(as_of)).alias("today"),
    )
    types = areas.groupBy(F.lower(F.trim(F.col("key"))).alias("area")).agg(
        F.min_by("area_type", "key").alias("area_type"))
    return counts.join(types, "area", "left").select(
        "area", "area_type", "task_count", "p0", "p1", "p2", "p3", "todo", "in_progress",
        "done", "on_hold", "today")


def area_kpis(tasks: DataFrame) -> DataFrame:
    """Per area: task count, finished tasks, completion ratio and mean hours
    from creation to completion over finished tasks with a completion time."""
    done = is_done(F.col("status"))
    hours = (F.unix_micros("completed_at") - F.unix_micros("created_at")) / F.lit(3.6e9)
    return tasks.groupBy(_area_key().alias("area")).agg(
        F.count(F.lit(1)).alias("task_count"),
        count_where(done).alias("done"),
        F.avg(F.when(done & F.col("completed_at").isNotNull(), hours)).alias(
            "mean_completion_hours"),
    ).select(
        "area", "task_count", "done",
        (F.col("done") / F.col("task_count")).cast("double").alias("completion_ratio"),
        F.col("mean_completion_hours").cast("double"),
    )


def traffic_light(ratio: Column, target: float, higher_is_better: bool = True,
                  band: float = 0.1) -> Column:
    """green when the target is met, yellow within ``band`` of it, else red;
    NULL for a NULL ratio."""
    near = round(target - band, 10) if higher_is_better else round(target + band, 10)
    if higher_is_better:
        return (F.when(ratio.isNull(), F.lit(None).cast("string"))
                .when(ratio >= target, F.lit("green")).when(ratio >= near, F.lit("yellow"))
                .otherwise(F.lit("red")))
    return (F.when(ratio.isNull(), F.lit(None).cast("string"))
            .when(ratio <= target, F.lit("green")).when(ratio <= near, F.lit("yellow"))
            .otherwise(F.lit("red")))


def weekly_kpis(tasks: DataFrame, domains: DataFrame,
                business: Sequence[str] = BUSINESS_DOMAINS) -> DataFrame:
    """Per ISO week (Monday start, UTC) with any created or completed task:
    P1 throughput (completed / created, target >= 0.8), schedule adherence
    (completed on the focus date, >= 0.7) and business share of new P1 work
    (<= 0.8), each with a traffic light."""
    def week(ts: str) -> Column:
        return F.date_trunc("week", F.col(ts)).cast("date")

    p1 = F.coalesce(F.col("priority").isin(*P1_FORMS), F.lit(False))
    with_domain = tasks.join(name_lookup(domains, "domain_id", "domain_name"), "domain_id", "left")
    created = with_domain.select(
        week("created_at").alias("week_start"), F.lit(True).alias("is_created"), p1.alias("p1"),
        F.coalesce(F.lower("domain_name").isin(*business), F.lit(False)).alias("business"),
        F.lit(False).alias("adherent"))
    completed = tasks.where(F.col("completed_at").isNotNull()).select(
        week("completed_at").alias("week_start"), F.lit(False).alias("is_created"),
        p1.alias("p1"), F.lit(False).alias("business"),
        F.coalesce(F.to_date("completed_at") == F.col("focus_date"), F.lit(False))
        .alias("adherent"))
    events = created.unionByName(completed)
    made, p1c = F.col("is_created"), F.col("p1")
    per_week = events.groupBy("week_start").agg(
        F.count_if(made & p1c).alias("p1_created"),
        F.count_if(~made & p1c).alias("p1_completed"),
        F.count_if(~made).alias("completed"),
        F.count_if(~made & F.col("adherent")).alias("adherent"),
        F.count_if(made & p1c & F.col("business")).alias("business_p1"),
    )
    throughput = F.try_divide(F.col("p1_completed"), F.nullif(F.col("p1_created"), F.lit(0)))
    adherence = F.try_divide(F.col("adherent"), F.nullif(F.col("completed"), F.lit(0)))
    share = F.try_divide(F.col("business_p1"), F.nullif(F.col("p1_created"), F.lit(0)))
    return per_week.select(
        "week_start", "p1_created", "p1_completed",
        throughput.cast("double").alias("throughput"),
        adherence.cast("double").alias("adherence"),
        share.cast("double").alias("business_share"),
    ).select(
        "*",
        traffic_light(F.col("throughput"), 0.8).alias("throughput_light"),
        traffic_light(F.col("adherence"), 0.7).alias("adherence_light"),
        traffic_light(F.col("business_share"), 0.8, higher_is_better=False)
        .alias("business_light"),
    )


def project_pace(projects: DataFrame, milestones: DataFrame, tasks: DataFrame,
                 as_of: DateLike = AS_OF, tolerance: float = 10.0) -> DataFrame:
    """Per project: task-weighted milestone progress against linear expected
    progress between start and target date, a pace verdict within
    ``tolerance`` points, and finished tasks per elapsed day.

    Progress is finished / all tasks over the tasks of the project's
    milestones (a task counts through its milestone).  Expected progress is
    the elapsed share of the planned span, clamped to 0-100; projects
    without both dates have no expectation and no verdict.
    """
    per_milestone = tasks.where(F.col("milestone_id").isNotNull()).groupBy(
        F.col("milestone_id").alias("id")).agg(
        F.count(F.lit(1)).alias("total"), count_where(is_done(F.col("status"))).alias("finished"))
    per_project = (
        milestones.select("id", F.col("project_id")).join(per_milestone, "id", "left")
        .where(F.col("project_id").isNotNull())
        .groupBy("project_id").agg(
            F.count(F.lit(1)).alias("milestones"),
            F.coalesce(F.sum("total"), F.lit(0)).cast("bigint").alias("total_tasks"),
            F.coalesce(F.sum("finished"), F.lit(0)).cast("bigint").alias("done_tasks"),
        )
    )
    today = as_date(as_of)
    span = F.datediff("target_date", "start_date")
    elapsed = F.datediff(today, "start_date")
    expected = F.when(
        span > 0, F.greatest(F.lit(0.0), F.least(F.lit(100.0), elapsed * 100.0 / span)))
    progress = F.when(F.col("total_tasks") > 0,
                      F.col("done_tasks") * 100.0 / F.col("total_tasks"))
    verdict = (
        F.when(F.col("expected_pct").isNull() | F.col("progress_pct").isNull(),
               F.lit(None).cast("string"))
        .when(F.col("progress_pct") > F.col("expected_pct") + tolerance, F.lit("ahead"))
        .when(F.col("progress_pct") < F.col("expected_pct") - tolerance, F.lit("behind"))
        .otherwise(F.lit("on_pace"))
    )
    return (
        projects.select(F.col("id").alias("project_id"), "name", "start_date", "target_date")
        .join(per_project, "project_id", "left")
        .fillna({"milestones": 0, "total_tasks": 0, "done_tasks": 0})
        .select(
            "project_id", "name", "start_date", "target_date", "milestones", "total_tasks",
            "done_tasks", progress.cast("double").alias("progress_pct"),
            expected.cast("double").alias("expected_pct"),
            F.when(elapsed > 0, F.col("done_tasks") / elapsed).cast("double")
            .alias("tasks_per_day"),
        )
        .withColumn("pace_status", verdict)
    )


def backlog_trend(tasks: DataFrame, domains: DataFrame, as_of: DateLike) -> DataFrame:
    """Per domain and week: tasks created and completed, and those open and
    overdue when the week ended.

    Weeks start on Monday (UTC) and run without gaps from a domain's first
    created task to the last week that ended by ``as_of``.  Each task is turned
    into the weeks in which it enters and leaves the backlog, so the running
    sums go over one row per domain and week.
    """
    def week(at: Column) -> Column:
        return F.to_date(F.date_trunc("week", at))

    created = week(F.col("created_at"))
    done = F.when(is_done(F.col("status")), week(F.coalesce("completed_at", "updated_at")))
    late = F.when(created.isNotNull() & F.col("due_date").isNotNull(), F.greatest(created, week(F.col("due_date"))))

    def event(at: Column, **counts: int) -> Column:
        return F.struct(at.alias("week_start"), *[
            F.lit(counts.get(c, 0)).cast("bigint").alias(c) for c in ("created", "completed", "open", "overdue")])

    def after(start: Column) -> Column:
        return F.when(start.isNotNull() & done.isNotNull(), F.greatest(start, done))

    events = tasks.select("domain_id", F.explode(F.array(
        event(created, created=1, open=1), event(done, completed=1), event(after(created), open=-1),
        event(late, overdue=1), event(after(late), overdue=-1))).alias("e")).select("domain_id", "e.*").where(
        F.col("week_start").isNotNull())
    weekly = events.groupBy("domain_id", "week_start").agg(
        *[F.sum(c).alias(c) for c in ("created", "completed", "open", "overdue")])
    last = F.date_sub(week(as_date(as_of)), 7)
    first = F.min(F.when(F.col("created") > 0, F.col("week_start")))
    empty = weekly.groupBy("domain_id").agg(first.alias("first")).where(F.col("first") <= last).select(
        "domain_id", F.explode(F.sequence("first", last, F.expr("interval 7 days"))).alias("week_start"),
        F.lit(True).alias("listed"))
    so_far = Window.partitionBy("domain_id").orderBy("week_start").rowsBetween(Window.unboundedPreceding, 0)
    filled = weekly.unionByName(empty, allowMissingColumns=True).groupBy("domain_id", "week_start").agg(
        F.max("listed").alias("listed"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("created", "completed", "open", "overdue")])
    return filled.select(
        "*", F.sum("open").over(so_far).alias("open_at_end"), F.sum("overdue").over(so_far).alias("overdue_at_end"),
    ).where("listed").join(name_lookup(domains, "domain_id", "domain"), "domain_id", "left").select(
        "domain_id", "week_start", "domain", "created", "completed", "open_at_end", "overdue_at_end")
