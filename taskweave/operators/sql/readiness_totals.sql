-- Totals over the current pages (edited since 2025-01-08): ready to sync, and skippable for a missing field.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_edited_time DESC, exported_at DESC,
                                 export_file DESC) AS r
    FROM page_versions WHERE last_edited_time >= TIMESTAMPTZ '2025-01-08 00:00:00+00'
  ) WHERE r = 1 AND NOT archived
), f AS (
  SELECT nullif(lower(properties['Domain'].select.name), '') IS NOT NULL
         AND nullif(lower(properties['Venture'].select.name), '') IS NOT NULL
         AND nullif(properties['Priority'].select.name, '') IS NOT NULL AS ready
  FROM cur
)
SELECT count(*) FILTER (WHERE ready) AS ready, count(*) FILTER (WHERE NOT ready) AS skippable FROM f
