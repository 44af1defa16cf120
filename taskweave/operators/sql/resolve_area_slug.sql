-- A project's area as a venture slug, else a domain slug with the venture named like the project.
WITH p AS (
  SELECT id, name, area, lower(area) AS a FROM projects WHERE area IS NOT NULL
), by_venture AS (
  SELECT p.id, min(v.id) AS venture_id FROM p JOIN ventures v ON v.slug = p.a GROUP BY p.id
), by_domain AS (
  SELECT p.id, min(d.id) AS domain_id FROM p JOIN domains d ON d.slug = p.a GROUP BY p.id
), named AS (
  SELECT p.id, min(v.id) AS venture_id
  FROM p JOIN by_domain bd ON bd.id = p.id
  JOIN ventures v ON v.primary_domain_id = bd.domain_id AND lower(v.name) = lower(p.name)
  GROUP BY p.id
)
SELECT p.id AS project_id,
       CASE WHEN bv.venture_id IS NOT NULL THEN v.primary_domain_id ELSE bd.domain_id END AS domain_id,
       CASE WHEN bv.venture_id IS NOT NULL THEN bv.venture_id
            WHEN bd.domain_id IS NOT NULL THEN n.venture_id END AS venture_id,
       CASE WHEN bv.venture_id IS NULL AND bd.domain_id IS NULL THEN 'Area "' || p.area || '" could not be resolved to a domain or venture' END AS error
FROM p LEFT JOIN by_venture bv ON bv.id = p.id LEFT JOIN ventures v ON v.id = bv.venture_id
LEFT JOIN by_domain bd ON bd.id = p.id LEFT JOIN named n ON n.id = p.id
