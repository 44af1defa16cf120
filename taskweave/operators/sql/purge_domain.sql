-- Impact of deleting the relationships domain with its ventures: deleted, nulled and blocking rows, refused on any blocker.
WITH d AS (SELECT id FROM domains WHERE slug = 'relationships'),
v AS (SELECT id FROM ventures WHERE primary_domain_id IN (SELECT id FROM d)),
raw AS (
  SELECT 'domains' AS table_name, (SELECT count(*) FROM d) AS deleted, 0 AS nulled, 0 AS blockers
  UNION ALL SELECT 'ventures', (SELECT count(*) FROM v), 0, 0
  UNION ALL SELECT 'projects', 0,
         (SELECT count(*) FROM projects WHERE venture_id IN (SELECT id FROM v)),
         (SELECT count(*) FROM projects WHERE domain_id IN (SELECT id FROM d))
  UNION ALL SELECT 'area_map', 0,
         (SELECT count(*) FROM area_map WHERE domain_id IN (SELECT id FROM d)
                                          OR venture_id IN (SELECT id FROM v)), 0
  UNION ALL SELECT 'tasks', 0, 0,
         (SELECT count(*) FROM tasks WHERE domain_id IN (SELECT id FROM d)
                                       OR venture_id IN (SELECT id FROM v))
), flag AS (SELECT sum(blockers) > 0 AS refused FROM raw)
SELECT table_name,
       CAST(CASE WHEN refused THEN 0 ELSE deleted END AS BIGINT) AS deleted,
       CAST(CASE WHEN refused THEN 0 ELSE nulled END AS BIGINT) AS nulled,
       CAST(blockers AS BIGINT) AS blockers, refused
FROM raw, flag
