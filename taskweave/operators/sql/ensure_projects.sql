-- Projects the accepted, resolved bulk rows need that do not exist yet, named by the first row processed.
WITH ok AS (
  SELECT * FROM bulk_task_rows
  WHERE title IS NOT NULL AND venture IS NOT NULL AND status IS NOT NULL AND priority IS NOT NULL
    AND (due_date IS NULL OR due_date = '' OR (regexp_matches(due_date, '^\d{4}-\d{2}-\d{2}($|[T ])')
         AND TRY_CAST(substr(due_date, 1, 10) AS DATE) IS NOT NULL))
    AND (focus_date IS NULL OR focus_date = '' OR (regexp_matches(focus_date, '^\d{4}-\d{2}-\d{2}($|[T ])')
         AND TRY_CAST(substr(focus_date, 1, 10) AS DATE) IS NOT NULL))
    AND project IS NOT NULL AND project <> ''
), match AS (
  SELECT ok.venture AS text, v.id, v.primary_domain_id,
         row_number() OVER (PARTITION BY ok.venture
                            ORDER BY (lower(v.slug) = lower(ok.venture)) DESC, v.id) AS r
  FROM (SELECT DISTINCT venture FROM ok) ok
  JOIN ventures v ON lower(v.slug) = lower(ok.venture) OR lower(v.name) = lower(ok.venture)
), rows AS (
  SELECT m.id AS venture_id, m.primary_domain_id AS domain_id, lower(ok.project) AS name_key,
         ok.project, ok.priority, ok.loaded_at, ok.source_file, ok.line_no
  FROM ok JOIN match m ON m.text = ok.venture AND m.r = 1
), firsts AS (
  SELECT venture_id, name_key, any_value(domain_id) AS domain_id,
         arg_min(project, (loaded_at, source_file, line_no)) AS name,
         arg_min(priority, (loaded_at, source_file, line_no)) AS raw_priority
  FROM rows GROUP BY venture_id, name_key
)
SELECT f.venture_id, f.name_key, f.name,
       CASE WHEN raw_priority IS NULL THEN 'P2'
            WHEN contains(lower(raw_priority), 'p0') OR contains(lower(raw_priority), 'urgent') THEN 'P0'
            WHEN contains(lower(raw_priority), 'p1') OR contains(lower(raw_priority), 'high') THEN 'P1'
            WHEN contains(lower(raw_priority), 'p2') OR contains(lower(raw_priority), 'medium') THEN 'P2'
            WHEN contains(lower(raw_priority), 'p3') OR contains(lower(raw_priority), 'low') THEN 'P3'
            ELSE 'P2' END AS priority,
       'Active' AS status, f.domain_id
FROM firsts f
WHERE NOT EXISTS (SELECT 1 FROM projects p WHERE p.venture_id = f.venture_id AND lower(p.name) = f.name_key)
