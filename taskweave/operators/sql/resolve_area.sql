-- Legacy area text to a domain or venture: alias map, then domain slug, then venture slug.
WITH inputs AS (
  SELECT key AS area FROM legacy_areas WHERE key IS NOT NULL
  UNION SELECT area FROM projects WHERE area IS NOT NULL
  UNION SELECT area FROM tasks WHERE area IS NOT NULL
), k AS (
  SELECT area, lower(trim(area)) AS k FROM inputs
), t1 AS (
  SELECT k.area, 1 AS tier,
         CASE WHEN m.venture_id IS NOT NULL THEN 'venture' ELSE 'domain' END AS resolved_type,
         CASE WHEN m.venture_id IS NOT NULL THEN v.primary_domain_id ELSE m.domain_id END AS domain_id,
         m.venture_id AS venture_id
  FROM k JOIN area_map m ON m.legacy_area_key = k.k
  LEFT JOIN ventures v ON v.id = m.venture_id
), t2 AS (
  SELECT k.area, 2 AS tier, 'domain' AS resolved_type, d.id AS domain_id, NULL AS venture_id
  FROM k JOIN domains d ON d.slug = k.k
), t3 AS (
  SELECT k.area, 3 AS tier, 'venture' AS resolved_type, v.primary_domain_id AS domain_id, v.id AS venture_id
  FROM k JOIN ventures v ON v.slug = k.k
), best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY area ORDER BY tier) AS r
    FROM (SELECT * FROM t1 UNION ALL SELECT * FROM t2 UNION ALL SELECT * FROM t3)
  ) WHERE r = 1
)
SELECT b.area, b.resolved_type, d.slug AS domain_slug,
       CASE WHEN b.resolved_type = 'venture' THEN v.slug END AS venture_slug,
       b.domain_id, CASE WHEN b.resolved_type = 'venture' THEN b.venture_id END AS venture_id
FROM best b LEFT JOIN domains d ON d.id = b.domain_id LEFT JOIN ventures v ON v.id = b.venture_id
