-- Newest non-archived version of each page edited since 2025-01-08.
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_edited_time DESC, exported_at DESC,
                                export_file DESC) AS r
  FROM page_versions WHERE last_edited_time >= TIMESTAMPTZ '2025-01-08 00:00:00+00'
)
SELECT id, last_edited_time, exported_at, export_file FROM ranked WHERE r = 1 AND NOT archived
