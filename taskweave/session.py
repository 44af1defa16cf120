"""Spark session defaults and the shared checkpoint folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job relies on: UTC wall clock (dates and ISO weeks are
# computed in UTC), adaptive execution so shuffle partition counts follow
# the data, and skew-join splitting for hot keys such as one busy venture.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "taskweave",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    ``master`` is left to the cluster manager when not given.  On a
    cluster, ``shuffle_partitions`` should be sized so that one shuffle
    partition holds roughly 128-256 MB; AQE then coalesces small ones.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def apply_sql_defaults(spark: SparkSession) -> SparkSession:
    """Set what results depend on in a session built elsewhere: dates, ISO
    weeks and day partitions are defined in UTC.  All else stays as it is."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def is_local(spark: SparkSession) -> bool:
    """Whether the session runs in local mode (one machine)."""
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; a local session without one
    gets a new temporary folder, a cluster session without one is an
    error."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    if not is_local(spark):
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    return checkpoint_dir(spark, tempfile.mkdtemp(prefix="taskweave-"))


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into a new folder under the shared checkpoint
    folder and continue from the written files, cutting its lineage.

    Used where one intermediate feeds several outputs of a multi-step job.
    Writing Parquet computes the plan a single time (an RDD checkpoint
    computes it twice unless cached) and keeps the columnar format, so
    later steps still prune columns and push filters into the scan.
    """
    spark = df.sparkSession
    path = f"{ensure_checkpoint_dir(spark).rstrip('/')}/materialized-{uuid.uuid4().hex}"
    df.write.parquet(path)
    delete_at_exit(spark, path)
    return spark.read.parquet(path)


def key_hashes(rows: DataFrame, *key: Column) -> DataFrame:
    """The distinct hashes of a key in ``rows``, for ``rows_among``.

    They are written first.  Spark then knows how small they are and sends them
    to a large table, where a join with the rows themselves would shuffle it."""
    return materialize(rows.select(F.xxhash64(*key).alias("_hash")).distinct())


def rows_among(table: DataFrame, hashes: DataFrame, *key: Column) -> DataFrame:
    """Rows of ``table`` whose key has one of ``hashes``: all rows that an exact
    join by the key needs, and hardly any others."""
    return table.join(hashes, F.xxhash64(*key) == F.col("_hash"), "left_semi")


def delete_at_exit(spark: SparkSession, path: str) -> None:
    """Delete a folder that this session has written when its JVM ends."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's streaming checkpoint and output, under
    the shared checkpoint folder.  In a local session without one, a new
    temporary folder stands in for it."""
    base = ensure_checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def checkpoint_dir(spark: SparkSession, fallback: str | None = None) -> str:
    """Return the shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster names a folder every executor can reach.  Only when the
    setting is absent (a local test session) is ``fallback`` installed as
    the checkpoint folder; without a fallback that is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    if fallback is None:
        raise RuntimeError("spark.checkpoint.dir is not set; configure a shared folder")
    os.makedirs(fallback, exist_ok=True)
    spark.sparkContext.setCheckpointDir(fallback)
    return spark.sparkContext.getCheckpointDir() or fallback
