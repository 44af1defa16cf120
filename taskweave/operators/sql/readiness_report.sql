-- Every missing required field of each current page (edited since 2025-01-08) and whether it is ready.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_edited_time DESC, exported_at DESC,
                                 export_file DESC) AS r
    FROM page_versions WHERE last_edited_time >= TIMESTAMPTZ '2025-01-08 00:00:00+00'
  ) WHERE r = 1 AND NOT archived
), f AS (
  SELECT id, nullif(lower(properties['Domain'].select.name), '') AS domain,
         nullif(lower(properties['Venture'].select.name), '') AS venture,
         nullif(properties['Priority'].select.name, '') AS priority
  FROM cur
)
SELECT id,
       nullif(concat_ws(', ', CASE WHEN domain IS NULL THEN 'domain' END,
                        CASE WHEN venture IS NULL THEN 'venture' END,
                        CASE WHEN priority IS NULL THEN 'priority' END), '') AS missing_fields,
       domain IS NOT NULL AND venture IS NOT NULL AND priority IS NOT NULL AS ready
FROM f
