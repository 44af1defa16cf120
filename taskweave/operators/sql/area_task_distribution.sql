-- Per area (lower, trimmed): unify-dialect priority counts, migration-dialect status counts, tasks focused today.
WITH t AS (
  SELECT lower(trim(area)) AS area, focus_date,
         CASE WHEN priority IS NULL THEN NULL
              WHEN lower(priority) LIKE '%p0%' OR lower(priority) LIKE '%urgent%' THEN 'P0'
              WHEN lower(priority) LIKE '%p1%' OR lower(priority) LIKE '%high%' THEN 'P1'
              WHEN lower(priority) LIKE '%p2%' OR lower(priority) LIKE '%medium%' THEN 'P2'
              WHEN lower(priority) LIKE '%p3%' OR lower(priority) LIKE '%low%' THEN 'P3'
              ELSE 'P2' END AS p,
         CASE WHEN status IN ('To Do', 'In Progress', 'Done', 'On Hold') THEN status
              WHEN status IN ('In progress', 'in progress', 'in_progress', '🔄 In Progress') THEN 'In Progress'
              WHEN status IN ('Complete', 'complete', 'completed', '✅ Done') THEN 'Done'
              WHEN status IN ('On hold', 'on hold', 'on_hold', '⏸️ On Hold') THEN 'On Hold'
              ELSE 'To Do' END AS s
  FROM tasks
), types AS (
  SELECT lower(trim(key)) AS area, arg_min(area_type, key) AS area_type FROM legacy_areas GROUP BY 1
)
SELECT t.area, any_value(types.area_type) AS area_type, count(*) AS task_count,
       count(*) FILTER (WHERE p = 'P0') AS p0, count(*) FILTER (WHERE p = 'P1') AS p1,
       count(*) FILTER (WHERE p = 'P2') AS p2, count(*) FILTER (WHERE p = 'P3') AS p3,
       count(*) FILTER (WHERE s = 'To Do') AS todo, count(*) FILTER (WHERE s = 'In Progress') AS in_progress,
       count(*) FILTER (WHERE s = 'Done') AS done, count(*) FILTER (WHERE s = 'On Hold') AS on_hold,
       count(*) FILTER (WHERE focus_date = DATE '2025-01-15') AS today
FROM t LEFT JOIN types ON types.area = t.area
GROUP BY t.area
