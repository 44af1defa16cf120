-- Missing project domains from the venture, then the area name, then the domain named work.
WITH filled AS (
  SELECT p.id, p.area,
         coalesce(p.domain_id, v.primary_domain_id,
                  (SELECT min(d.id) FROM domains d WHERE lower(d.name) = lower(p.area)),
                  (SELECT min(d.id) FROM domains d WHERE d.name = 'work')) AS domain_id
  FROM projects p LEFT JOIN ventures v ON v.id = p.venture_id
)
SELECT f.id, f.domain_id, coalesce(d.name, f.area) AS area
FROM filled f LEFT JOIN domains d ON d.id = f.domain_id
