-- Row and active counts of the five hierarchy tables.
SELECT 'domains' AS entity_type, count(*) AS count, count(*) FILTER (WHERE is_active) AS active_count FROM domains
UNION ALL SELECT 'ventures', count(*), count(*) FILTER (WHERE is_active) FROM ventures
UNION ALL SELECT 'projects', count(*), count(*) FILTER (WHERE status = 'Active') FROM projects
UNION ALL SELECT 'milestones', count(*), count(*) FILTER (WHERE status IN ('in_progress', 'planned')) FROM milestones
UNION ALL SELECT 'tasks', count(*), count(*) FILTER (WHERE status IS NOT NULL
  AND status NOT IN ('Done', '✅ Done', 'completed', 'on_hold', '⏸️ On Hold')) FROM tasks
