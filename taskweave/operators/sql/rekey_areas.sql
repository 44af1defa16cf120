-- Legacy areas listed as venture aliases take the venture's slug as key, unless that key collides.
WITH listed AS (
  SELECT a.key AS old_key, min(v.slug) AS new_key
  FROM legacy_areas a JOIN area_map m ON m.legacy_area_key = a.key AND m.venture_id IS NOT NULL
  JOIN ventures v ON v.id = m.venture_id
  GROUP BY a.key
), ok AS (
  SELECT l.old_key, l.new_key FROM listed l
  WHERE NOT EXISTS (SELECT 1 FROM legacy_areas o WHERE o.key = l.new_key AND o.key <> l.old_key)
    AND NOT EXISTS (SELECT 1 FROM listed o WHERE o.new_key = l.new_key AND o.old_key <> l.old_key)
)
SELECT a.key AS old_key, coalesce(ok.new_key, a.key) AS key,
       CASE WHEN ok.new_key IS NOT NULL THEN 'venture' ELSE a.area_type END AS area_type,
       CASE WHEN ok.new_key IS NOT NULL THEN 'work' ELSE a.parent_domain END AS parent_domain
FROM legacy_areas a LEFT JOIN ok ON ok.old_key = a.key
