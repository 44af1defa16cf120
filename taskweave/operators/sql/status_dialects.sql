-- Every raw task status spelling in use mapped under the sync, bulk and migration dialects.
WITH raw AS (
  SELECT properties['Status'].select.name AS raw FROM page_versions
  UNION SELECT status FROM bulk_task_rows
  UNION SELECT status FROM tasks
), l AS (
  SELECT raw, lower(raw) AS v,
         regexp_matches(raw, '[\x{1F400}-\x{1F7FF}\x{2705}\x{23F8}\x{FE0F}]') AS has_emoji
  FROM raw
)
SELECT raw,
  CASE WHEN raw IS NULL OR raw = '' THEN NULL
       WHEN has_emoji THEN
         CASE WHEN contains(raw, 'On Hold') THEN 'On Hold'
              WHEN contains(raw, 'In Progress') THEN 'In Progress'
              WHEN contains(raw, 'Done') OR contains(raw, 'Complete') THEN 'Done'
              ELSE 'To Do' END
       WHEN contains(v, 'hold') THEN 'On Hold'
       WHEN contains(v, 'progress') THEN 'In Progress'
       WHEN contains(v, 'done') OR contains(v, 'complete') THEN 'Done'
       ELSE 'To Do' END AS sync,
  CASE WHEN raw IS NULL THEN 'To Do'
       WHEN starts_with(v, 'in progress') OR starts_with(raw, '🔄') OR v = 'in_progress' THEN 'In Progress'
       WHEN v IN ('done', 'complete', 'completed') OR starts_with(raw, '✅') THEN 'Done'
       WHEN v IN ('on hold', 'on_hold') OR starts_with(raw, '⏸') THEN 'On Hold'
       ELSE 'To Do' END AS bulk,
  CASE WHEN raw IN ('To Do', 'In Progress', 'Done', 'On Hold') THEN raw
       WHEN raw IN ('In progress', 'in progress', 'in_progress', '🔄 In Progress') THEN 'In Progress'
       WHEN raw IN ('Complete', 'complete', 'completed', '✅ Done') THEN 'Done'
       WHEN raw IN ('On hold', 'on hold', 'on_hold', '⏸️ On Hold') THEN 'On Hold'
       ELSE 'To Do' END AS migration
FROM l
