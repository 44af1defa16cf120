"""taskweave: task-sync and planning analytics on Apache Spark.

The library keeps a domain -> venture -> project -> milestone -> task
hierarchy in Parquet tables and computes everything around it with
DataFrames: change capture from exported page feeds, cleaning and
fingerprinting, set-based merges, scheduling / progress / finance
reports, data-quality audits and service telemetry.

Sub-packages:

* ``functions`` - vocabularies and column expressions (cleaning, dates).
* ``sources``   - table catalog, change feeds, staging loads and sinks.
* ``operators`` - DataFrame -> DataFrame jobs (reports, joins, merges,
  audits, telemetry).
* ``plans``     - multi-step jobs that write state (sync pass, bulk
  ingestion, purges).
* ``streaming`` - Structured Streaming versions of the sync pass and the
  alert feed.
* ``jobs``      - named entry points taking ``(spark, base_dir)``.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
