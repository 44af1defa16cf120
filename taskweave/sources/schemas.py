"""Current schemas of the hierarchy's tables, for conforming older rows."""

from __future__ import annotations

from pyspark.sql import types as T

TASKS_DDL = (
    "id string, title string, domain_id string, venture_id string, project_id string, "
    "milestone_id string, priority string, status string, due_date date, focus_date date, "
    "focus_slot string, assignee string, page_id string, external_hash string, area string, "
    "completed_at timestamp, created_at timestamp, updated_at timestamp"
)

OPS_LOGS_DDL = (
    "operation string, title string, entity_type string, entity_id string, metadata string, "
    "project_id string, created_by string, created_at timestamp"
)


def schema(ddl: str) -> T.StructType:
    """A StructType from a column list in DDL form."""
    return T.StructType.fromDDL(ddl)
