"""Reading the hierarchy's tables from a folder of Parquet files.

A table named ``t`` lives at ``<base>/t.parquet`` (a file or a folder of
part files).  Parquet carries the schema, so nothing is inferred, and every
read is lazy: Catalyst prunes columns and pushes filters into the scan of
whatever the job finally selects.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


class Catalog:
    """Named Parquet tables under one base folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.base_dir}/{name}.parquet"

    def stream_path(self, name: str) -> str:
        """The table's path as a glob matching exactly that table, which the
        streaming file source accepts whether the table is one file or a
        folder of part files."""
        path = self.path(name)
        return f"{path[:-1]}[{path[-1]}]"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def try_read(self, name: str) -> DataFrame | None:
        """The table, or None when it does not exist."""
        try:
            return self.read(name)
        except AnalysisException:
            return None

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.read(name)
