-- Legacy area alias map: listed venture aliases, domain slugs, an area-type fallback, then identity rows for every slug.
WITH a AS (
  SELECT lower(trim(key)) AS k, key, area_type FROM legacy_areas
), per_area AS (
  SELECT a.k, a.key,
         CASE WHEN m.venture_id IS NOT NULL THEN v.primary_domain_id
              WHEN d.id IS NOT NULL THEN d.id
              WHEN a.area_type = 'business' THEN (SELECT min(id) FROM domains WHERE slug = 'work')
              ELSE (SELECT min(id) FROM domains WHERE slug = 'relationships') END AS domain_id,
         m.venture_id
  FROM a LEFT JOIN area_map m ON m.legacy_area_key = a.k AND m.venture_id IS NOT NULL
  LEFT JOIN ventures v ON v.id = m.venture_id
  LEFT JOIN domains d ON d.slug = a.k
), first_per_key AS (
  SELECT k, domain_id, venture_id FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY key) AS r FROM per_area) WHERE r = 1
), ident AS (
  SELECT k, domain_id, venture_id FROM (
    SELECT *, row_number() OVER (PARTITION BY k ORDER BY venture_id IS NOT NULL DESC) AS r FROM (
      SELECT slug AS k, id AS domain_id, NULL AS venture_id FROM domains
      UNION ALL SELECT slug, primary_domain_id, id FROM ventures)) WHERE r = 1
)
SELECT k AS legacy_area_key, domain_id, venture_id FROM first_per_key WHERE k NOT IN (SELECT k FROM ident)
UNION ALL SELECT k, domain_id, venture_id FROM ident
