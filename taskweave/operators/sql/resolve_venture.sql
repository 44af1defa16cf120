-- Venture text of bulk rows to a venture: slug match before name match, then lowest id.
WITH texts AS (SELECT DISTINCT venture AS venture_text FROM bulk_task_rows WHERE venture IS NOT NULL),
cands AS (
  SELECT t.venture_text, v.id, v.primary_domain_id,
         row_number() OVER (PARTITION BY t.venture_text
                            ORDER BY CASE WHEN lower(v.slug) = lower(t.venture_text) THEN 0 ELSE 1 END, v.id) AS r
  FROM texts t JOIN ventures v
    ON lower(v.slug) = lower(t.venture_text) OR lower(v.name) = lower(t.venture_text)
)
SELECT t.venture_text, c.id AS venture_id, c.primary_domain_id AS domain_id,
       CASE WHEN c.id IS NULL THEN 'Venture not found: ' || t.venture_text END AS error
FROM texts t LEFT JOIN cands c ON c.venture_text = t.venture_text AND c.r = 1
