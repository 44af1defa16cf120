-- Write-back outbox: linked current pages whose Linked box or stored task id disagrees with the link.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_edited_time DESC, exported_at DESC,
                                 export_file DESC) AS r
    FROM page_versions WHERE last_edited_time >= TIMESTAMPTZ '2025-01-08 00:00:00+00'
  ) WHERE r = 1 AND NOT archived
), f AS (
  SELECT id, nullif(lower(properties['Domain'].select.name), '') AS domain,
         nullif(lower(properties['Venture'].select.name), '') AS venture,
         nullif(properties['Priority'].select.name, '') AS priority,
         coalesce(properties['Linked'].checkbox, false) AS linked,
         nullif(properties['Supabase Task ID'].rich_text[1].plain_text, '') AS source_task_id
  FROM cur
)
SELECT f.id AS page_id, l.task_id, true AS linked
FROM f JOIN task_links l ON l.page_id = f.id
WHERE domain IS NOT NULL AND venture IS NOT NULL AND priority IS NOT NULL
  AND (NOT linked OR source_task_id IS NULL OR source_task_id <> l.task_id)
