"""Named jobs: each takes ``(spark, base_dir)`` and returns a DataFrame.

``base_dir`` is a folder of Parquet tables (see ``sources.catalog``).  The
parameters a job needs beyond its tables (report date, cursor, vocabulary)
take their documented defaults here; call the functions in ``operators``
and ``plans`` directly to pass others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taskweave.operators import audits, backlog, capture, history, kpis, reports, resolve, telemetry, vocabulary
from taskweave.plans import archive, bulk, legacy, purge, sync
from taskweave.sources import change_feed, sinks, staging
from taskweave.operators import maintenance, merge
from taskweave.session import apply_sql_defaults, materialize, run_folder
from taskweave.sources.catalog import Catalog
from taskweave.sources.store import TableStore
from taskweave.streaming import alerts, operation_report, service_report, sync_stream as sync_streaming

AS_OF = dt.date(2025, 1, 15)
#: Cursor of the sync before its first daily pass.
SINCE_TIME = dt.datetime(2025, 1, 8)


def _cat(spark: SparkSession, base_dir: str) -> Catalog:
    apply_sql_defaults(spark)
    return Catalog(spark, base_dir)


# ---------------------------------------------------------------- reports

def project_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.project_progress(c.projects, c.ventures, c.domains, c.tasks)


def project_status(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    c = _cat(spark, base_dir)
    progress = reports.project_progress(c.projects, c.ventures, c.domains, c.tasks)
    return reports.project_status(progress, as_of).select(
        "id", "total_tasks", "completion_percentage", "health_status")


def project_progress_status(spark: SparkSession, base_dir: str,
                            as_of: dt.date = AS_OF) -> DataFrame:
    """Progress, money and ROI of every project with its health verdict."""
    c = _cat(spark, base_dir)
    progress = reports.project_progress(c.projects, c.ventures, c.domains, c.tasks)
    return reports.project_status(progress, as_of)


def domain_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.domain_overview(c.domains, c.ventures, c.projects, c.tasks)


def venture_overview(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.venture_overview(c.ventures, c.domains, c.projects, c.tasks)


def domain_finance_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.domain_finance_totals(c.domains, c.projects)


def finance_roi(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    totals = reports.domain_finance_totals(c.domains, c.projects)
    return reports.finance_roi(totals).select(
        "domain_id", "net_profit", "roi_percentage", "performance_status")


def today_time_blocks(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.today_time_blocks(c.tasks, c.ventures, as_of)


def week_ahead(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    return reports.week_ahead(_cat(spark, base_dir).tasks, as_of)


def focus_today(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.focus_today(c.tasks, c.domains, c.ventures, c.projects, c.milestones, as_of)


def focus_by_category(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                      category: str = "personal") -> DataFrame:
    return reports.focus_by_category(focus_today(spark, base_dir, as_of), category)


def daily_schedule(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.daily_schedule(c.tasks, c.ventures, c.domains, c.projects, as_of)


def needs_scheduling(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.needs_scheduling(c.tasks, c.ventures, c.domains, c.projects, as_of)


def needs_time_blocking(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.needs_time_blocking(c.tasks, c.ventures, c.domains, c.projects)


def recent_tasks(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.recent_tasks(c.tasks, c.projects, c.ventures, c.milestones, k)


def system_inventory(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return reports.system_inventory(c.domains, c.ventures, c.projects, c.milestones, c.tasks)


# --------------------------------------------------------- change capture

SINCE = change_feed.SINCE


def _current_pages(spark: SparkSession, base_dir: str, since=SINCE) -> DataFrame:
    return change_feed.latest_versions(_cat(spark, base_dir).page_versions, since,
                                       columns=("properties",))


def change_feed_latest(spark: SparkSession, base_dir: str, since=SINCE) -> DataFrame:
    versions = _cat(spark, base_dir).page_versions
    return change_feed.latest_versions(versions, since, columns=()).select(
        "id", "last_edited_time", "exported_at", "export_file")


def flatten_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return capture.flatten_pages(_cat(spark, base_dir).page_versions)


def page_fingerprint(spark: SparkSession, base_dir: str, since=SINCE) -> DataFrame:
    return capture.page_fingerprint(_current_pages(spark, base_dir, since))


def route_required(spark: SparkSession, base_dir: str, since=SINCE) -> DataFrame:
    flat = capture.flatten_pages(_current_pages(spark, base_dir, since))
    return capture.route_required(flat).select("id", "skip_reason")


def readiness_report(spark: SparkSession, base_dir: str, since=SINCE) -> DataFrame:
    flat = capture.flatten_pages(_current_pages(spark, base_dir, since))
    return capture.readiness_report(flat)


def _pages_with_hash(spark: SparkSession, base_dir: str, since=SINCE) -> DataFrame:
    current = _current_pages(spark, base_dir, since)
    return capture.flatten_pages(
        current.withColumn("hash", capture.fingerprint_column()), keep=("id", "hash"))


def readiness_totals(spark: SparkSession, base_dir: str, since=SINCE) -> DataFrame:
    """One row: current pages ready to sync and pages that would be skipped."""
    flat = capture.flatten_pages(_current_pages(spark, base_dir, since))
    return capture.readiness_totals(capture.readiness_report(flat))


def detect_changes(spark: SparkSession, base_dir: str, since=SINCE) -> DataFrame:
    pages = _pages_with_hash(spark, base_dir, since)
    return capture.detect_changes(pages, _cat(spark, base_dir).task_links).select(
        "id", "already_synced")


def writeback_feed(spark: SparkSession, base_dir: str, since=SINCE) -> DataFrame:
    flat = capture.route_required(capture.flatten_pages(_current_pages(spark, base_dir, since)))
    return capture.writeback_feed(flat, _cat(spark, base_dir).task_links)


def advance_cursor(spark: SparkSession, base_dir: str, since=SINCE) -> DataFrame:
    return capture.advance_cursor(_cat(spark, base_dir).page_versions, since)


# ------------------------------------------------------------- vocabulary

def _raw_sources(c: Catalog, prop: str, column: str, tables: tuple[str, ...]) -> DataFrame:
    frames = [c.page_versions.select(vocabulary.page_select(prop).alias("raw"))]
    frames += [c.read(t).select(F.col(column).alias("raw")) for t in tables]
    return vocabulary.distinct_raw(*frames)


def priority_dialects(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    raw = _raw_sources(c, "Priority", "priority",
                       ("bulk_task_rows", "tasks", "projects", "milestones"))
    return vocabulary.priority_dialects(raw)


def status_dialects(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    raw = _raw_sources(c, "Status", "status", ("bulk_task_rows", "tasks"))
    return vocabulary.status_dialects(raw)


def slot_matching(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    raw = _raw_sources(c, "Focus Slot", "focus_slot", ("bulk_task_rows", "tasks"))
    return vocabulary.slot_matching(raw)


def slot_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    return vocabulary.slot_aliases(_cat(spark, base_dir).tasks)


def value_audit(spark: SparkSession, base_dir: str, table: str = "tasks",
                column: str = "focus_slot") -> DataFrame:
    return vocabulary.value_audit(_cat(spark, base_dir).read(table), column)


# -------------------------------------------------------------- telemetry

NOW = telemetry.NOW


def alert_feed(spark: SparkSession, base_dir: str, min_level: str = "warn") -> DataFrame:
    return telemetry.alert_feed(_cat(spark, base_dir).service_logs, min_level)


def run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.run_summary(_cat(spark, base_dir).service_logs)


def service_health(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    return telemetry.service_health(_cat(spark, base_dir).service_logs, now)


def counts_by_type(spark: SparkSession, base_dir: str, table: str = "service_logs",
                   column: str = "event_kind") -> DataFrame:
    return telemetry.counts_by_type(_cat(spark, base_dir).read(table), column)


def latency_stats(spark: SparkSession, base_dir: str, last_n: int = 100) -> DataFrame:
    return telemetry.latency_stats(_cat(spark, base_dir).service_logs, last_n)


def metric_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return telemetry.metric_trend(_cat(spark, base_dir).service_logs)


def operation_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    spans = telemetry.operation_spans(_cat(spark, base_dir).service_logs)
    return spans.select("operation_id", "operation_type", "service", "started_at",
                        "duration_ms", "total_steps", "result_status", "steps")


def active_operations(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    return telemetry.active_operations(_cat(spark, base_dir).service_logs, now)


def ops_log(spark: SparkSession, base_dir: str) -> DataFrame:
    spans = telemetry.operation_spans(_cat(spark, base_dir).service_logs)
    return telemetry.ops_log(spans)


# ----------------------------------------------------------------- audits

def orphans(spark: SparkSession, base_dir: str, child: str = "tasks", parent: str = "projects",
            fk: str = "project_id") -> DataFrame:
    c = _cat(spark, base_dir)
    return audits.orphans(c.read(child), c.read(parent), fk)


def unused_parents(spark: SparkSession, base_dir: str, parent: str = "projects",
                   child: str = "tasks", fk: str = "project_id") -> DataFrame:
    c = _cat(spark, base_dir)
    return audits.unused_parents(c.read(parent), c.read(child), fk)


def duplicate_names(spark: SparkSession, base_dir: str, table: str = "projects",
                    column: str = "name") -> DataFrame:
    return audits.duplicate_names(_cat(spark, base_dir).read(table), column)


def relationship_profile(spark: SparkSession, base_dir: str, child: str = "tasks",
                         parent: str = "projects", fk: str = "project_id") -> DataFrame:
    c = _cat(spark, base_dir)
    return audits.relationship_profile(c.read(child), c.read(parent), fk)


def relationship_summary(spark: SparkSession, base_dir: str, child: str = "tasks",
                         parent: str = "projects", fk: str = "project_id") -> DataFrame:
    """One row: parent count, distinct keys the children reference and
    children without a key."""
    c = _cat(spark, base_dir)
    return audits.relationship_summary(c.read(child), c.read(parent), fk)


def issue_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return audits.issue_summary(audits.hierarchy_findings(c.tasks, c.projects, c.milestones))


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    tables = {name: c.try_read(name) for name in audits.EXPECTED_TABLES}
    return audits.table_profile(spark, tables)


def hierarchy_mismatches(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return audits.hierarchy_mismatches(c.tasks, c.projects)


def constraint_violations(spark: SparkSession, base_dir: str,
                          vocabulary_name: str = audits.STRICT) -> DataFrame:
    c = _cat(spark, base_dir)
    tables = {t: c.read(t) for t in ("domains", "ventures", "projects", "milestones", "tasks")}
    return audits.constraint_violations(tables, vocabulary_name)


# ------------------------------------------------------ resolution, lists

def resolve_venture(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return resolve.resolve_venture(c.bulk_task_rows, c.ventures)


def resolve_area_slug(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return resolve.resolve_area_slug(c.projects, c.ventures, c.domains)


def resolve_area(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    values = vocabulary.distinct_raw(
        c.legacy_areas.select("key"), c.projects.select("area"), c.tasks.select("area"))
    return resolve.resolve_area(values, c.area_map, c.domains, c.ventures, column="raw")


def project_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return resolve.project_domains(c.projects, c.domains, c.ventures)


def nest_domains(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return resolve.nest_domains(c.domains, c.ventures)


def nest_ventures(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return resolve.nest_ventures(c.ventures, c.domains, c.projects)


def tasks_by_owner(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return resolve.tasks_by_owner(c.tasks, c.projects, c.ventures)


def tasks_by_project(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return resolve.tasks_by_project(c.tasks, c.projects, c.ventures)


# ------------------------------------------------------------------- KPIs

def ledger_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return kpis.ledger_totals(c.finance_entries, c.projects)


def time_block_utilization(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF,
                           capacity: int = 3) -> DataFrame:
    return kpis.time_block_utilization(_cat(spark, base_dir).tasks, as_of, capacity)


def area_task_distribution(spark: SparkSession, base_dir: str,
                           as_of: dt.date = AS_OF) -> DataFrame:
    c = _cat(spark, base_dir)
    return kpis.area_task_distribution(c.tasks, c.legacy_areas, as_of)


def area_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpis.area_kpis(_cat(spark, base_dir).tasks)


def weekly_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return kpis.weekly_kpis(c.tasks, c.domains)


def project_pace(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    c = _cat(spark, base_dir)
    return kpis.project_pace(c.projects, c.milestones, c.tasks, as_of)


# ------------------------------------------------- staging, merges, sync

def _state(c: Catalog) -> sync.HierarchyState:
    return sync.HierarchyState(c.domains, c.ventures, c.projects, c.milestones, c.tasks,
                               c.task_links)


def load_staging(spark: SparkSession, base_dir: str) -> DataFrame:
    checked = staging.validate_staging(_cat(spark, base_dir).bulk_task_rows)
    return checked.select("source_file", "line_no", "title", "venture", "status", "priority",
                          "due_date", "focus_date", "attempts", "accepted", "reject_reason")


def _bulk_rows(c: Catalog) -> DataFrame:
    staged, _ = staging.load_staging(c.bulk_task_rows)
    rows = bulk.staging_rows(staged, c.ventures)
    return rows.where(F.col("error").isNull())


def ensure_projects(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    c = _cat(spark, base_dir)
    new, _ = merge.ensure_projects(_bulk_rows(c), c.projects, now)
    return new.select("venture_id", "name_key", "name", "priority", "status", "domain_id")


def ensure_milestones(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    c = _cat(spark, base_dir)
    good = _bulk_rows(c)
    _, project_keys = merge.ensure_projects(good, c.projects, now)
    new, _ = merge.ensure_milestones(merge.attach_parents(good, project_keys), c.milestones, now)
    return new.select("id", "project_id", "name_key", "name", "status", "priority")


def _sync(spark: SparkSession, base_dir: str, since=SINCE, now=NOW) -> sync.SyncResult:
    c = _cat(spark, base_dir)
    return sync.sync_batch(_state(c), c.page_versions, since, now)


def sync_run_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts of one sync pass from its own outcomes: pages processed, tasks
    created and updated, pages skipped, errors, success rate and alert."""
    return _sync(spark, base_dir).summary


def merge_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sync(spark, base_dir).merged.select(
        "page_id", "task_id", "venture_id", "domain_id", "project_id", "milestone_id",
        "created", "updated")


def patch_tasks(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    c = _cat(spark, base_dir)
    result = _sync(spark, base_dir)
    _, outcomes = merge.patch_tasks(c.tasks, result.ready_rows, now)
    return outcomes.select("page_id", "task_id", "action")


def upsert_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sync(spark, base_dir).state.links


def incremental_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    return _sync(spark, base_dir).outcomes


def bulk_ingest(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    c = _cat(spark, base_dir)
    staged, _ = staging.load_staging(c.bulk_task_rows)
    result = bulk.process_staging(staged, _state(c), now)
    return result.outcomes.join(
        result.staging.select(F.col("id").alias("bulk_id"), "attempts"), "bulk_id")


# ------------------------------------------------------------ maintenance

def standardize_tasks(spark: SparkSession, base_dir: str) -> DataFrame:
    tasks = maintenance.standardize_tasks(_cat(spark, base_dir).tasks)
    return tasks.select("id", "priority", "status", "focus_slot")


def standardize_plans(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    projects = maintenance.standardize_projects(c.projects).select(
        F.lit("project").alias("entity"), "id", "priority")
    milestones = maintenance.standardize_milestones(c.milestones).select(
        F.lit("milestone").alias("entity"), "id", "priority")
    return projects.unionByName(milestones)


def backfill_domain(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return maintenance.backfill_domain(c.projects, c.ventures, c.domains).select(
        "id", "domain_id", "area")


def build_area_map(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return maintenance.build_area_map(c.legacy_areas, c.area_map, c.domains, c.ventures)


def rekey_areas(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return maintenance.rekey_areas(c.legacy_areas, c.area_map, c.ventures).select(
        "old_key", "key", "area_type", "parent_domain")


def upsert_dimension(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """Load the venture-type legacy areas into the ventures dimension.  Areas
    whose parent names no domain are left out, with the action ``rejected``:
    every venture belongs to a domain."""
    c = _cat(spark, base_dir)
    rows = maintenance.legacy_ventures(c.legacy_areas, c.domains)
    placed = F.col("primary_domain_id").isNotNull()
    loaded = maintenance.upsert_dimension(
        c.ventures, rows.where(placed), "slug", now, "update", "venture")
    rejected = rows.where(~placed).withColumn("action", F.lit("rejected"))
    return loaded.unionByName(rejected, allowMissingColumns=True)


def insert_children(spark: SparkSession, base_dir: str) -> DataFrame:
    """Insert the venture-type legacy areas as ventures under the domain
    their parent slug names; accepted and rejected rows together."""
    c = _cat(spark, base_dir)
    children = c.legacy_areas.where(F.col("area_type").isin("venture", "business")).select(
        F.lower(F.trim("key")).alias("slug"), "name", "description",
        F.col("parent_domain").alias("parent_slug"))
    accepted, rejected = maintenance.insert_children(
        children, c.ventures, c.domains, "parent_slug", "primary_domain_id", True)
    return accepted.withColumn("reason", F.lit(None).cast("string")).unionByName(
        rejected).select("slug", "name", "parent_slug", "primary_domain_id",
                         F.col("reason").isNull().alias("accepted"), "reason")


def purge_domain(spark: SparkSession, base_dir: str, slug: str = "relationships") -> DataFrame:
    c = _cat(spark, base_dir)
    tables = {t: c.read(t) for t in ("domains", "ventures", "projects", "area_map", "tasks")}
    return purge.purge_domain(tables, slug).report


def clean_slate(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    report, _ = purge.clean_slate({t: c.read(t) for t in purge.PURGE_ORDER})
    return report


def areas_compat(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return maintenance.areas_compat(c.area_map, c.domains, c.ventures)


# -------------------------------------------------------------- streaming

def alert_stream(spark: SparkSession, base_dir: str, min_level: str = "warn") -> DataFrame:
    """The alert feed over the service log read as a stream, into a fresh
    sink under the session's checkpoint folder."""
    c = _cat(spark, base_dir)
    folder = run_folder(spark, "alert-stream")
    out = alerts.run_alert_stream(spark, c.stream_path("service_logs"), f"{folder}/alerts",
                                  f"{folder}/checkpoint", min_level)
    return out.select("log_id", "ts", "service", "level", "priority", "status",
                      "correlation_id")


def sync_stream(spark: SparkSession, base_dir: str, since=SINCE, now=NOW) -> DataFrame:
    """The sync pass as a stream over the page versions that have landed,
    committing each micro-batch to a fresh store under the session's
    checkpoint folder; returns the outcomes of every committed batch."""
    c = _cat(spark, base_dir)
    folder = run_folder(spark, "sync-stream")
    return sync_streaming.run_sync_stream(
        spark, c.stream_path("page_versions"), f"{folder}/store", f"{folder}/checkpoint", _state(c),
        since, now)


def alert_table_append(spark: SparkSession, base_dir: str) -> DataFrame:
    """The alert table after a feed has been appended twice, as when a job is
    run again: every alert is there once."""
    feed = telemetry.alert_feed(_cat(spark, base_dir).service_logs)
    path = f"{run_folder(spark, 'alert-table')}/alerts"
    for _ in range(2):
        sinks.append_alerts(feed, path)
    return spark.read.parquet(path).select(
        F.col(sinks.ALERT_DAY).alias("day"), "log_id", "ts", "service", "level", "priority",
        "status", "correlation_id")


def legacy_page_fingerprint(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of the current pages in the older page layout."""
    pages = change_feed.latest_versions(
        _cat(spark, base_dir).legacy_page_versions, "1970-01-01", columns=("properties",))
    return pages.select("id", capture.legacy_fingerprint_column().alias("hash"))


def area_map_violations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rules of the alias map that its rows break, or would break with the
    areas that projects name added to it."""
    c = _cat(spark, base_dir)
    targets = ("domain_id", "venture_id")
    offered = c.projects.select(F.col("area").alias("legacy_area_key"), *targets).distinct()
    aliases = c.area_map.select(F.lit("area_map").alias("source"), "legacy_area_key", *targets).unionByName(
        offered.select(F.lit("projects").alias("source"), "*"))
    return audits.alias_violations(aliases, c.domains, c.ventures)


def resumed_sync(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily sync passes that each start at the cursor the one before stored,
    and what became of every page they took."""
    c = _cat(spark, base_dir)
    store = TableStore(spark, run_folder(spark, "resumed-sync"))
    first, since, passes = dt.datetime(2025, 1, 9), SINCE_TIME, None
    for day in range(8):
        now = first + dt.timedelta(days=day)
        start = sync.current_cursor(store, since)
        landed = c.page_versions.where(F.col("exported_at") <= F.lit(now))
        sync.resume_sync(store, _state(c), landed, now, start)
        named = F.when(F.col("outcome") == "skipped", F.col("detail")).when(
            F.col("outcome") == "error", F.lit("failed")).otherwise(F.col("outcome"))
        outcomes = store.read("sync_outcomes").select(
            F.lit(now).alias("pass_time"), F.lit(start).alias("since"),
            F.col("id").alias("page_id"), named.alias("outcome"))
        passes = outcomes if passes is None else passes.unionByName(outcomes)
    return passes


# ---------------------------------------------------- pages and their tasks

def page_history(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.page_history(_cat(spark, base_dir).page_versions)


def status_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """How pages move between statuses."""
    return history.status_flow(_cat(spark, base_dir).page_versions)


def missed_edits(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.missed_edits(_cat(spark, base_dir).page_versions)


def sync_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    c = _cat(spark, base_dir)
    return history.sync_drift(c.page_versions, c.tasks, c.ventures)


def writeback_after_merge(spark: SparkSession, base_dir: str, since=SINCE, now=NOW) -> DataFrame:
    """The page updates that are due after a sync pass, as written to its
    outbox."""
    c = _cat(spark, base_dir)
    result = sync.sync_batch(_state(c), c.page_versions, since, now, skip_stale=False)
    store = TableStore(spark, run_folder(spark, "outbox"))
    return store.commit("pass", {"writeback_outbox": result.writeback})["writeback_outbox"]


def bulk_staging_state(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """The staging queue after one pass over all of it."""
    c = _cat(spark, base_dir)
    staged, _ = staging.load_staging(c.bulk_task_rows)
    queue = bulk.process_staging(staged, _state(c), now).staging
    return queue.select("source_file", "line_no", "title", "venture", "attempts", "created_task_id",
                        "processed_at", "error_message")


def insert_projects(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """Add the projects that bulk rows ask for to the projects table, and tell
    which requests were accepted."""
    c = _cat(spark, base_dir)
    requests = c.bulk_task_rows.where("project != ''").select(
        F.col("project").alias("name"), F.col("venture").alias("venture_slug"))
    decided = materialize(maintenance.insert_projects(requests, c.ventures, now))
    projects = c.projects
    added = merge.append_rows(projects.limit(0), decided.where("accepted"))
    TableStore(spark, run_folder(spark, "projects")).commit(
        "requests", {}, appended={"projects": (projects.unionByName(added), added)})
    return decided.select("name", "venture_slug", "accepted", "venture_id", "error")


def migrate_legacy_pages(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """Turn pages of the older layout into tasks and tell what became of each."""
    c = _cat(spark, base_dir)
    pages = materialize(legacy.migrate_pages(c.legacy_page_versions, c.area_map, c.domains, c.ventures))
    legacy.commit_migration(TableStore(spark, run_folder(spark, "migration")), "legacy", pages, c.tasks, now)
    return pages.drop("assignee", "hash", "reason")


def service_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily report per service, stored as a table that the service log is
    merged into as a stream."""
    c = _cat(spark, base_dir)
    report = service_report.update_service_report(
        spark, c.stream_path("service_logs"), run_folder(spark, "service-report"))
    return report.select("service", "day", *[f for f in report.columns if f not in ("service", "day")])


def archive_projects(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """Move completed projects and what belongs to them into archive tables, and
    tell which rows were archived or detached."""
    c = _cat(spark, base_dir)
    plan = archive.archive_projects({t: c.read(t) for t in ("projects", "task_links", *archive.OWNED)})
    archive.commit_archive(TableStore(spark, run_folder(spark, "archive")), "archive", plan, now)
    return plan.report


def merge_duplicates(spark: SparkSession, base_dir: str, now=NOW) -> DataFrame:
    """Merge repeated projects and milestones, and tell which row replaces which."""
    c = _cat(spark, base_dir)
    report, tables = archive.merge_duplicates({t: c.read(t) for t in ("projects", *archive.OWNED)})
    TableStore(spark, run_folder(spark, "merge-duplicates")).commit("merge", tables, now)
    return report


def backlog_trend(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Weekly backlog per domain."""
    c = _cat(spark, base_dir)
    return kpis.backlog_trend(c.tasks, c.domains, as_of)


def operation_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Operations that were completed, failed or abandoned, followed while the
    service log is read as a stream."""
    c = _cat(spark, base_dir)
    return operation_report.update_operation_report(
        spark, c.stream_path("service_logs"), run_folder(spark, "operation-report"))


def schedule_backlog(spark: SparkSession, base_dir: str, as_of: dt.date = AS_OF, now=NOW) -> DataFrame:
    """Plan open tasks without a date, or with a missed one, into free work blocks,
    write them to the tasks table and tell the new dates and slots."""
    tasks = _cat(spark, base_dir).tasks
    schedule = materialize(backlog.schedule_backlog(tasks, as_of))
    TableStore(spark, run_folder(spark, "backlog")).commit(
        "schedule", {}, now, merged={"tasks": backlog.apply_schedule(tasks, schedule, as_of)})
    return schedule
