-- First missing required field of each current page (edited since 2025-01-08), a skip rather than an error.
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
SELECT id, CASE WHEN domain IS NULL THEN 'missing_domain' WHEN venture IS NULL THEN 'missing_venture'
                WHEN priority IS NULL THEN 'missing_priority' END AS skip_reason
FROM f
