-- Cursor after the pass: latest edit over all versions fetched since 2025-01-08.
SELECT 'pages' AS source,
       coalesce(max(last_edited_time), TIMESTAMPTZ '2025-01-08 00:00:00+00') AS last_synced_at,
       count(DISTINCT id) AS pages_fetched
FROM page_versions WHERE last_edited_time >= TIMESTAMPTZ '2025-01-08 00:00:00+00'
