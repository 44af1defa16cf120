"""From captured pages to flat, cleaned, fingerprinted rows.

All steps are column expressions over the page feed (no per-row Python):
property access on the nested map, first-fragment extraction with ``get``
(NULL rather than an error for empty arrays), cleaning, and a SHA-256 over
the compact JSON of the business fields.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taskweave.operators.common import as_timestamp
from taskweave.functions.cleaning import (
    blank_to_null,
    canonical_slot_for_hash,
    clean_priority,
    clean_status,
)
from taskweave.sources.change_feed import edited_since

# Page property names of the task database.
PROPERTY_NAMES = {
    "title": "Task",
    "domain": "Domain",
    "venture": "Venture",
    "project": "Project",
    "milestone": "Milestone",
    "priority": "Priority",
    "status": "Status",
    "assignee": "Assignee",
    "due_date": "Due Date",
    "focus_date": "Focus Date",
    "focus_slot": "Focus Slot",
    "linked": "Linked",
    "source_task_id": "Supabase Task ID",
}

FLAT_COLUMNS = (
    "title", "domain", "venture", "project", "milestone", "priority", "status", "assignee",
    "due_date", "focus_date", "focus_slot", "linked", "source_task_id", "area",
)

# Fields required before a page may be merged, in the order they are checked.
REQUIRED_FIELDS = ("domain", "venture", "priority")


def _prop(name: str) -> Column:
    return F.try_element_at(F.col("properties"), F.lit(name))


def _first_text(name: str, member: str) -> Column:
    return blank_to_null(F.get(_prop(name)[member], 0)["plain_text"])


def _select(name: str) -> Column:
    return blank_to_null(_prop(name)["select"]["name"])


def _date(name: str) -> Column:
    return blank_to_null(_prop(name)["date"]["start"])


def flatten_pages(pages: DataFrame, keep: Sequence[str] = ("id", "last_edited_time")) -> DataFrame:
    """Nested page properties to flat capture fields.

    Text fields read the first fragment only; empty text is NULL; title
    defaults to ``Untitled`` and linked to false; domain and venture are
    lower-cased (not trimmed); area is venture, else domain.  Priority,
    status and focus slot stay raw.
    """
    p = PROPERTY_NAMES
    domain = F.lower(_select(p["domain"]))
    venture = F.lower(_select(p["venture"]))
    flat = {
        "title": F.coalesce(_first_text(p["title"], "title"), F.lit("Untitled")),
        "domain": domain,
        "venture": venture,
        "project": _first_text(p["project"], "rich_text"),
        "milestone": _first_text(p["milestone"], "rich_text"),
        "priority": _select(p["priority"]),
        "status": _select(p["status"]),
        "assignee": _first_text(p["assignee"], "rich_text"),
        "due_date": _date(p["due_date"]),
        "focus_date": _date(p["focus_date"]),
        "focus_slot": _select(p["focus_slot"]),
        "linked": F.coalesce(_prop(p["linked"])["checkbox"], F.lit(False)),
        "source_task_id": _first_text(p["source_task_id"], "rich_text"),
        "area": F.coalesce(venture, domain),
    }
    return pages.select(*keep, *[flat[c].alias(c) for c in FLAT_COLUMNS])


#: What makes up a page's synced content, in the order in which it is hashed.
CONTENT_FIELDS = ("title", "domain", "venture", "project", "milestone", "priority", "due", "assignee",
                  "status", "focusSlot", "focusDate")


def content_column() -> Column:
    """A page's synced content from its raw properties, as a struct of
    ``CONTENT_FIELDS``.

    Missing values are empty text (title included); priority and status are
    cleaned (sync dialect); the slot loses its emoji prefix and takes the
    canonical spelling; dates stay raw.  Linked and the stored task id do not
    take part.
    """
    p = PROPERTY_NAMES
    empty = F.lit("")
    raw_priority = _prop(p["priority"])["select"]["name"]
    raw_status = _prop(p["status"])["select"]["name"]
    return F.struct(
        F.coalesce(_first_text(p["title"], "title"), empty).alias("title"),
        F.coalesce(F.lower(_select(p["domain"])), empty).alias("domain"),
        F.coalesce(F.lower(_select(p["venture"])), empty).alias("venture"),
        F.coalesce(_first_text(p["project"], "rich_text"), empty).alias("project"),
        F.coalesce(_first_text(p["milestone"], "rich_text"), empty).alias("milestone"),
        F.coalesce(clean_priority(raw_priority, "sync"), empty).alias("priority"),
        F.coalesce(_date(p["due_date"]), empty).alias("due"),
        F.coalesce(_first_text(p["assignee"], "rich_text"), empty).alias("assignee"),
        F.coalesce(clean_status(raw_status, "sync"), empty).alias("status"),
        canonical_slot_for_hash(_prop(p["focus_slot"])["select"]["name"]).alias("focusSlot"),
        F.coalesce(_date(p["focus_date"]), empty).alias("focusDate"),
    )


def content_hash(content: Column) -> Column:
    """SHA-256 (lower-case hex) of the compact JSON of a page's content."""
    return _json_sha256(F.to_json(content))


def fingerprint_column() -> Column:
    """The hash of a page's synced content, computed from the raw properties."""
    return content_hash(content_column())


def _json_sha256(text: Column) -> Column:
    """Lower-case hex SHA-256 of a compact JSON text, with control
    characters escaped in lower-case hex as JSON.stringify writes them (the
    JSON writer uses upper case).

    Escaped backslashes are set aside first (as a NUL character, which the
    writer never emits unescaped), so a literal backslash followed by the
    letters of an escape is left alone.  Only texts holding a ``\\u00``
    sequence pay for the rewrite."""
    hold = "\u0000"
    lowered = F.regexp_replace(text, r"\\\\", hold)
    for code in ("000B", "000E", "000F", "001A", "001B", "001C", "001D", "001E", "001F"):
        lowered = F.replace(lowered, F.lit("\\u" + code), F.lit("\\u" + code.lower()))
    lowered = F.replace(lowered, F.lit(hold), F.lit("\\\\"))
    return F.sha2(F.when(text.contains("\\u00"), lowered).otherwise(text), 256)


# ----------------------------------------------------- legacy page profile
#
# Pages of the older task database name their fields differently and carry
# one free ``Area`` select instead of domain and venture.  Nothing is
# cleaned: priority, status and slot stay as typed.

# Page property names of the older task database.
LEGACY_PROPERTY_NAMES = {
    "title": "Title",
    "area": "Area",
    "project": "Project",
    "milestone": "Milestone",
    "priority": "Priority",
    "status": "Status",
    "assignee": "Assignee",
    "due_date": "Due",
    "focus_date": "Focus Date",
    "focus_slot": "Focus Slot",
    "linked": "Linked ✅",
    "source_task_id": "Supabase Task ID",
}

LEGACY_FLAT_COLUMNS = (
    "title", "area", "project", "milestone", "priority", "status", "assignee", "due_date",
    "focus_date", "focus_slot", "linked", "source_task_id",
)

# Skip label of a legacy page without an area.
LEGACY_SKIP_LABELS = {"area": "no_area"}


def flatten_legacy_pages(pages: DataFrame,
                         keep: Sequence[str] = ("id", "last_edited_time")) -> DataFrame:
    """Legacy pages to flat fields: first text fragment, empty text NULL,
    title defaulting to ``Untitled``, area lower-cased, linked defaulting to
    false; nothing else is cleaned."""
    p = LEGACY_PROPERTY_NAMES
    flat = {
        "title": F.coalesce(_first_text(p["title"], "title"), F.lit("Untitled")),
        "area": F.lower(_select(p["area"])),
        "project": _first_text(p["project"], "rich_text"),
        "milestone": _first_text(p["milestone"], "rich_text"),
        "priority": _select(p["priority"]),
        "status": _select(p["status"]),
        "assignee": _first_text(p["assignee"], "rich_text"),
        "due_date": _date(p["due_date"]),
        "focus_date": _date(p["focus_date"]),
        "focus_slot": _select(p["focus_slot"]),
        "linked": F.coalesce(_prop(p["linked"])["checkbox"], F.lit(False)),
        "source_task_id": _first_text(p["source_task_id"], "rich_text"),
    }
    return pages.select(*keep, *[flat[c].alias(c) for c in LEGACY_FLAT_COLUMNS])


def legacy_fingerprint_column() -> Column:
    """SHA-256 of the compact JSON of a legacy page's fields, keys in order
    title, area, project, milestone, priority, due, assignee, status,
    focusSlot, focusDate; missing values are empty text and nothing is
    cleaned."""
    p = LEGACY_PROPERTY_NAMES
    empty = F.lit("")
    fields = F.struct(
        F.coalesce(_first_text(p["title"], "title"), empty).alias("title"),
        F.coalesce(F.lower(_select(p["area"])), empty).alias("area"),
        F.coalesce(_first_text(p["project"], "rich_text"), empty).alias("project"),
        F.coalesce(_first_text(p["milestone"], "rich_text"), empty).alias("milestone"),
        F.coalesce(_select(p["priority"]), empty).alias("priority"),
        F.coalesce(_date(p["due_date"]), empty).alias("due"),
        F.coalesce(_first_text(p["assignee"], "rich_text"), empty).alias("assignee"),
        F.coalesce(_select(p["status"]), empty).alias("status"),
        F.coalesce(_select(p["focus_slot"]), empty).alias("focusSlot"),
        F.coalesce(_date(p["focus_date"]), empty).alias("focusDate"),
    )
    return _json_sha256(F.to_json(fields))


def route_legacy(flat: DataFrame) -> DataFrame:
    """Tag each flat legacy page without an area as a ``no_area`` skip."""
    return route_required(flat, ("area",), LEGACY_SKIP_LABELS)


def page_fingerprint(pages: DataFrame) -> DataFrame:
    """(id, hash) of each page."""
    return pages.select("id", fingerprint_column().alias("hash"))


def skip_reason(required: Sequence[str] = REQUIRED_FIELDS,
                labels: Mapping[str, str] | None = None) -> Column:
    """The label of the first required field that is NULL:
    ``missing_<field>`` unless ``labels`` names another."""
    reason = None
    for field in required:
        cond = F.col(field).isNull()
        label = F.lit((labels or {}).get(field, f"missing_{field}"))
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    return reason


def route_required(flat: DataFrame, required: Sequence[str] = REQUIRED_FIELDS,
                   labels: Mapping[str, str] | None = None) -> DataFrame:
    """Tag each flat page with the first missing required field (NULL when
    complete).  Tagged pages are skips, not errors."""
    return flat.withColumn("skip_reason", skip_reason(required, labels))


def readiness_report(flat: DataFrame, required: Sequence[str] = REQUIRED_FIELDS) -> DataFrame:
    """Per page, every missing required field joined by ", " (NULL when
    none) and whether it is ready to sync."""
    missing = F.array_compact(F.array(*[
        F.when(F.col(f).isNull(), F.lit(f)) for f in required
    ]))
    return flat.select(
        "id",
        F.when(F.size(missing) > 0, F.array_join(missing, ", ")).alias("missing_fields"),
        (F.size(missing) == 0).alias("ready"),
    )


def readiness_totals(report: DataFrame) -> DataFrame:
    """One row: pages ready to sync and pages that would be skipped."""
    return report.agg(
        F.count_if(F.col("ready")).alias("ready"),
        F.count_if(~F.col("ready")).alias("skippable"),
    )


def detect_changes(pages: DataFrame, links: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Whether each page is already synced.

    ``pages`` carries id, linked, source_task_id and hash.  A page is
    already synced only if it is linked, carries a task id, has a link row
    and the link's stored hash equals its hash.  Link columns named in
    ``carry`` come along (NULL without a link), so a caller needing more of
    the link row joins the links once.
    """
    stored = links.select(F.col("page_id").alias("id"), F.col("external_hash").alias("stored_hash"),
                          *carry)
    same = F.col("stored_hash").eqNullSafe(F.col("hash")) & F.col("stored_hash").isNotNull()
    synced = F.col("linked") & F.col("source_task_id").isNotNull() & same
    return pages.join(stored, "id", "left").withColumn(
        "already_synced", F.coalesce(synced, F.lit(False)))


def writeback_feed(pages: DataFrame, links: DataFrame) -> DataFrame:
    """Outbox rows (page_id, task_id, linked=true) for routed pages with a
    link whose Linked box is unset, or whose stored task id is missing or
    differs from the link's."""
    link = links.select(F.col("page_id").alias("id"), F.col("task_id").alias("link_task_id"))
    stale = (
        ~F.coalesce(F.col("linked"), F.lit(False))
        | F.col("source_task_id").isNull()
        | (F.col("source_task_id") != F.col("link_task_id"))
    )
    return (
        pages.where(F.col("skip_reason").isNull())
        .join(link, "id", "inner")
        .where(stale)
        .select(F.col("id").alias("page_id"), F.col("link_task_id").alias("task_id"),
                F.lit(True).alias("linked"))
    )


def advance_cursor(versions: DataFrame, since, source: str = "pages") -> DataFrame:
    """The cursor after a pass: the latest edit time over every version
    fetched (skipped, failed and archived pages included), or ``since``
    when nothing was fetched, with the number of distinct pages fetched."""
    fetched = edited_since(versions, since)
    return fetched.agg(
        F.max("last_edited_time").alias("latest"),
        F.count_distinct("id").alias("pages_fetched"),
    ).select(
        F.lit(source).alias("source"),
        F.coalesce(F.col("latest"), as_timestamp(since)).alias("last_synced_at"),
        "pages_fetched",
    )
