"""Small helpers shared by the report and audit jobs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.functions.vocab import CLOSED_STATUSES, DONE_STATUSES

DateLike = dt.date | str


def as_date(value: DateLike) -> Column:
    """A date literal from a ``date`` or ISO text."""
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def as_timestamp(value: dt.datetime | str) -> Column:
    """A UTC timestamp literal from a ``datetime`` or ISO text."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value).cast("timestamp")


def is_open(status: Column, closed: Sequence[str] = CLOSED_STATUSES) -> Column:
    """Open task: a status that is present and not closed."""
    return status.isNotNull() & ~status.isin(*closed)


def is_done(status: Column, done: Sequence[str] = DONE_STATUSES) -> Column:
    """Finished task (NULL status is not finished)."""
    return F.coalesce(status.isin(*done), F.lit(False))


def count_where(condition: Column) -> Column:
    """Number of rows of a group meeting ``condition`` (0 when none)."""
    return F.count_if(F.coalesce(condition, F.lit(False)))


def name_lookup(parent: DataFrame, key: str, label: str) -> DataFrame:
    """``(key, label)`` pairs of a parent table's id and name, for left joins.

    Parent keys are unique, so a left join onto them never multiplies the
    child rows.
    """
    return parent.select(F.col("id").alias(key), F.col("name").alias(label))


def half_up_percent(numerator: Column, denominator: Column) -> Column:
    """100 * numerator / denominator, rounded once with halves away from zero,
    as bigint.  Both sides are scaled to whole numbers (four decimals), so no
    digit is lost before the rounding.  A zero denominator gives NULL."""
    def whole(c: Column) -> Column:
        return F.abs(c.cast("decimal(30,4)") * 10000).cast("decimal(34,0)")

    above, below = whole(numerator), F.nullif(whole(denominator), F.lit(0))
    size = F.call_function("div", 200 * above + below, 2 * below)
    return F.when((numerator < 0) != (denominator < 0), -size).otherwise(size)


def js_round(value: Column) -> Column:
    """Round half toward +infinity, as JavaScript's Math.round does."""
    return F.floor(value + F.lit(0.5)).cast("bigint")
