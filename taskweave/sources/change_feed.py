"""Change feed of captured pages.

Pages arrive as exported versions: hourly export files that may repeat a
version exactly or deliver it days after its edit.  ``latest_versions``
reduces any such feed to the current version of each page edited at or
after a cursor.

The reduction is a grouped ``max_by`` rather than a window: Spark combines
it map-side, so a page with millions of versions (an automation page can
hold a tenth of the feed) leaves each map task as a single row instead of
being shipped whole to one reducer.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taskweave.operators.common import as_timestamp

SINCE = dt.datetime(2025, 1, 8, tzinfo=dt.timezone.utc)

# The nested property bag of a captured page: only the member matching the
# property's type is set.
PROPERTY_TYPE = T.StructType([
    T.StructField("title", T.ArrayType(T.StructType([T.StructField("plain_text", T.StringType())]))),
    T.StructField("rich_text", T.ArrayType(T.StructType([T.StructField("plain_text", T.StringType())]))),
    T.StructField("select", T.StructType([T.StructField("name", T.StringType())])),
    T.StructField("date", T.StructType([T.StructField("start", T.StringType())])),
    T.StructField("checkbox", T.BooleanType()),
])

PAGE_VERSION_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("last_edited_time", T.TimestampType()),
    T.StructField("created_time", T.TimestampType()),
    T.StructField("archived", T.BooleanType()),
    T.StructField("export_file", T.StringType()),
    T.StructField("exported_at", T.TimestampType()),
    T.StructField("properties", T.MapType(T.StringType(), PROPERTY_TYPE)),
])

VERSION_ORDER = ("last_edited_time", "exported_at", "export_file")


def edited_since(versions: DataFrame, since: dt.datetime | str = SINCE) -> DataFrame:
    """Versions edited at or after ``since`` (inclusive, so a page edited
    exactly at the cursor is read again)."""
    return versions.where(F.col("last_edited_time") >= as_timestamp(since))


def latest_versions(versions: DataFrame, since: dt.datetime | str = SINCE,
                    keep_archived: bool = False,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """One row per page: its newest version edited at or after ``since``.

    Ties on edit time go to the later export (``exported_at``, then file
    name); exact repeats are interchangeable.  Pages whose newest version is
    archived are dropped unless ``keep_archived``.  ``columns`` limits the
    carried columns (the version order and ``archived`` are always kept):
    the aggregate carries its value as one struct, which Catalyst cannot
    prune afterwards, so a caller that needs no properties says so here
    and the property map is never read.
    """
    wanted = set(columns) | set(VERSION_ORDER) | {"archived"} if columns is not None else None
    others = [c for c in versions.columns
              if c != "id" and (wanted is None or c in wanted)]
    order = F.struct(*[F.col(c) for c in VERSION_ORDER])
    latest = (
        edited_since(versions, since)
        .groupBy("id")
        .agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("v"))
        .select("id", *[F.col(f"v.{c}").alias(c) for c in others])
    )
    if not keep_archived and "archived" in others:
        latest = latest.where(~F.col("archived"))
    return latest


def read_exports(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Landed export files as page versions.

    ``fmt`` is ``parquet`` (one version per row) or ``json``: either one
    page per line or ``results`` envelopes holding a list of pages, as the
    source API pages them.  JSON is read with an explicit schema, never
    inferred.
    """
    if fmt == "parquet":
        return spark.read.schema(PAGE_VERSION_SCHEMA).parquet(path)
    if fmt != "json":
        raise ValueError(f"unsupported export format: {fmt}")
    envelope = T.StructType(
        list(PAGE_VERSION_SCHEMA.fields)
        + [T.StructField("results", T.ArrayType(PAGE_VERSION_SCHEMA))]
    )
    raw = spark.read.schema(envelope).option("mode", "PERMISSIVE").json(path)
    plain = raw.where(F.col("results").isNull()).select(*PAGE_VERSION_SCHEMA.fieldNames())
    nested = raw.where(F.col("results").isNotNull()).select(
        F.explode("results").alias("p")).select("p.*")
    out = plain.unionByName(nested)
    return out.withColumn("export_file", F.coalesce(F.col("export_file"), F.input_file_name()))
