-- Project and milestone priorities by the unify dialect; NULL milestone priority becomes P2.
WITH rules AS (
  SELECT 'project' AS entity, id, priority AS raw FROM projects
  UNION ALL SELECT 'milestone', id, priority FROM milestones
), mapped AS (
  SELECT entity, id,
         CASE WHEN raw IS NULL THEN NULL
              WHEN contains(lower(raw), 'p0') OR contains(lower(raw), 'urgent') THEN 'P0'
              WHEN contains(lower(raw), 'p1') OR contains(lower(raw), 'high') THEN 'P1'
              WHEN contains(lower(raw), 'p2') OR contains(lower(raw), 'medium') THEN 'P2'
              WHEN contains(lower(raw), 'p3') OR contains(lower(raw), 'low') THEN 'P3'
              ELSE 'P2' END AS priority
  FROM rules
)
SELECT entity, id, CASE WHEN entity = 'milestone' THEN coalesce(priority, 'P2') ELSE priority END AS priority
FROM mapped
