"""Planning the backlog: every open task without a date, or with a missed one,
gets a free work block of its assignee."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taskweave.functions.vocab import P1_FORMS, P2_FORMS, P3_FORMS
from taskweave.operators.common import DateLike, as_date, is_open
from taskweave.session import materialize

#: Slots of a day that tasks are planned into, in the order in which they fill.
WORK_BLOCKS = ("Deep Work Block 1", "Admin Block 1", "Deep Work Block 2", "Admin Block 2")
#: Consecutive tasks of a person that are joined with their shifts as one group.
STRETCH = 1024


def number_rows(df: DataFrame, group: str, order: list[Column]) -> DataFrame:
    """``df`` with the place of each row within its group (``number``, from 0).

    The rows are sorted over all partitions and only the rows that each partition
    holds of each group are counted, so a group may be larger than any task.
    """
    ordered = materialize(
        df.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
        .withColumn("at", F.monotonically_increasing_id()).withColumn("partition", F.spark_partition_id()))
    earlier = Window.partitionBy(group).orderBy("partition").rowsBetween(Window.unboundedPreceding, -1)
    runs = ordered.groupBy(group, "partition").agg(F.min("at").alias("first"), F.count("*").alias("n")).withColumn(
        "before", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    return ordered.join(runs, [group, "partition"]).withColumn(
        "number", F.col("at") - F.col("first") + F.col("before")).drop("at", "partition", "first", "before")


def _shifts(taken: DataFrame, planned: DataFrame) -> DataFrame:
    """By how many places the tasks numbered ``low`` to below ``high`` of a person
    move back because of places that are taken.

    ``taken`` has one row per taken place, at most four a day for each person.
    The j-th of them, at place p, moves all tasks from number p - j on.
    """
    in_order = Window.partitionBy("person").orderBy("place")
    moves = taken.withColumn("shift", F.row_number().over(in_order)).withColumn(
        "low", F.col("place") - F.col("shift") + 1)
    last = planned.groupBy("person").agg((F.max("number") + 1).alias("tasks"))
    moves = moves.withColumn("next", F.lead("low").over(in_order)).join(last, "person").withColumn(
        "high", F.least("next", "tasks")).where(F.col("low") < F.col("high"))
    stretches = F.sequence(F.floor(F.col("low") / STRETCH), F.floor((F.col("high") - 1) / STRETCH))
    return moves.select("person", "low", "high", "shift", F.explode(stretches).alias("stretch"))


def _undated(today: dt.date) -> Column:
    """Whether a task has no focus date or one that was missed."""
    return F.col("focus_date").isNull() | (F.col("focus_date") < today)


def schedule_backlog(tasks: DataFrame, as_of: DateLike) -> DataFrame:
    """New focus_date and focus_slot (plain) of every open task that has no focus
    date or one before ``as_of``.

    Each assignee's tasks take their free work blocks from ``as_of`` on, P1 before
    P2, P3 and all others, then by due date (none last) and id.  A block is taken
    if an open task of the assignee has it already.  Assignees are told apart
    without regard to case and surrounding spaces; tasks without one share the
    blocks of one further person.
    """
    today, priority = as_date(as_of), F.col("priority")
    urgency = F.when(priority.isin(*P1_FORMS), 1).when(priority.isin(*P2_FORMS), 2).when(
        priority.isin(*P3_FORMS), 3).otherwise(4)
    live = tasks.where(is_open(F.col("status"))).select(
        "id", "due_date", "focus_date", urgency.alias("urgency"),
        F.coalesce(F.lower(F.trim("assignee")), F.lit("")).alias("person"),
        # The slot's name, which may follow an emoji and a space.
        F.regexp_extract(F.coalesce("focus_slot", F.lit("")), r"^(?:[^\x00-\x7F]+ )?(.*)$", 1).alias("slot"))
    blocks = F.array(*[F.lit(b) for b in WORK_BLOCKS])
    per_day = len(WORK_BLOCKS)
    taken = live.where((F.col("focus_date") >= today) & F.col("slot").isin(*WORK_BLOCKS)).select(
        "person", (F.datediff("focus_date", today).cast("bigint") * per_day
                   + F.array_position(blocks, F.col("slot")) - 1).alias("place")).distinct()
    due = live.where(_undated(today)).select(
        "person", "urgency", "due_date", "id")
    planned = number_rows(due, "person", [F.col("urgency"), F.col("due_date").asc_nulls_last(), F.col("id")])
    moved = planned.withColumn("stretch", F.floor(F.col("number") / STRETCH)).alias("t").join(
        _shifts(taken, planned).alias("s"),
        (F.col("t.person") == F.col("s.person")) & (F.col("t.stretch") == F.col("s.stretch"))
        & (F.col("number") >= F.col("low")) & (F.col("number") < F.col("high")), "left")
    place = F.col("number") + F.coalesce("shift", F.lit(0))
    return moved.select(
        "id", F.date_add(today, F.floor(place / per_day).cast("int")).alias("focus_date"),
        F.get(blocks, (place % per_day).cast("int")).alias("focus_slot"))


def apply_schedule(tasks: DataFrame, schedule: DataFrame,
                   as_of: DateLike | None = None) -> tuple[DataFrame, DataFrame]:
    """``tasks`` with the dates and slots of ``schedule``, and the rows among them
    that it changed.

    Given the day that the schedule was made for, only the tasks that waited for
    a date then are joined with it, and all others are passed on as they are."""
    new = schedule.groupBy("id").agg(F.min(F.struct("focus_date", "focus_slot")).alias("planned"))
    waits = F.lit(True) if as_of is None else is_open(F.col("status")) & _undated(as_date(as_of))
    # Should an id be there twice, each of its rows takes the new date.  These ids
    # are written first, so that Spark knows how few they are.
    twice = materialize(tasks.where(~waits).select("id").join(new, "id", "left_semi").distinct())
    marked = tasks.join(twice.withColumn("twice", F.lit(True)), "id", "left")
    planned = waits | F.col("twice").isNotNull()
    joined = marked.where(planned).join(new, "id", "left")
    values = [F.coalesce(f"planned.{c}", c).alias(c) if c in ("focus_date", "focus_slot") else F.col(c)
              for c in tasks.columns]
    others = marked.where(~planned).select(tasks.columns)
    return joined.select(values).unionByName(others), joined.where("planned IS NOT NULL").select(values)
