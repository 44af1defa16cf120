-- Every raw priority spelling in use mapped under the sync, bulk and unify cleaning dialects.
WITH raw AS (
  SELECT properties['Priority'].select.name AS raw FROM page_versions
  UNION SELECT priority FROM bulk_task_rows
  UNION SELECT priority FROM tasks
  UNION SELECT priority FROM projects
  UNION SELECT priority FROM milestones
), l AS (
  SELECT raw, lower(raw) AS v FROM raw
)
SELECT raw,
  CASE WHEN raw IS NULL OR raw = '' THEN NULL
       WHEN contains(v, 'p0') OR contains(v, 'urgent') THEN 'P0'
       WHEN contains(v, 'p1') OR contains(v, 'high') OR contains(v, '🔥') THEN 'P1'
       WHEN contains(v, 'p2') OR contains(v, 'medium') OR contains(v, '🟡') THEN 'P2'
       WHEN contains(v, 'p3') OR contains(v, 'low') OR contains(v, '🟢') THEN 'P3'
       ELSE 'P2' END AS sync,
  CASE WHEN raw IS NULL THEN 'P2'
       WHEN contains(v, 'p0') OR contains(v, 'urgent') THEN 'P0'
       WHEN contains(v, 'p1') OR contains(v, 'high') THEN 'P1'
       WHEN contains(v, 'p2') OR contains(v, 'medium') THEN 'P2'
       WHEN contains(v, 'p3') OR contains(v, 'low') THEN 'P3'
       ELSE 'P2' END AS bulk,
  CASE WHEN raw IS NULL THEN NULL
       WHEN contains(v, 'p0') OR contains(v, 'urgent') THEN 'P0'
       WHEN contains(v, 'p1') OR contains(v, 'high') THEN 'P1'
       WHEN contains(v, 'p2') OR contains(v, 'medium') THEN 'P2'
       WHEN contains(v, 'p3') OR contains(v, 'low') THEN 'P3'
       ELSE 'P2' END AS unify
FROM l
