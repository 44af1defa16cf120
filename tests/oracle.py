"""Comparing a Spark result with a DuckDB statement of the same result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("domains", "ventures", "legacy_areas", "area_map", "projects", "milestones", "tasks",
          "task_links", "page_versions", "bulk_task_rows", "finance_entries", "service_logs")


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(base_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return columns, cur.fetchall()


def normal(value):
    """A comparable form of one value from either engine."""
    if value is None:
        return None
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, decimal.Decimal):
        return format(value.normalize(), "f") if value == value else None
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if hasattr(value, "asDict"):
        # A struct: compared by field name, as DuckDB returns it as a dict.
        return normal(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(normal(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted(((k, normal(v)) for k, v in value.items()), key=repr))
    return value


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def canonical(rows: list[tuple]) -> list[tuple]:
    return sorted((tuple(normal(v) for v in r) for r in rows), key=repr)


def assert_same(df: DataFrame, sql: str, base_dir: str) -> None:
    """The Spark result equals the DuckDB result as a multiset of rows,
    with the same column names in the same order."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, base_dir)
    assert s_cols == d_cols, f"columns differ: {s_cols} != {d_cols}"
    left, right = canonical(s_rows), canonical(d_rows)
    if left != right:
        only_spark = [r for r in left if r not in right][:5]
        only_sql = [r for r in right if r not in left][:5]
        raise AssertionError(
            f"{len(left)} vs {len(right)} rows; only in Spark: {only_spark}; "
            f"only in SQL: {only_sql}")
