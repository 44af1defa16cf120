-- Per ISO week: P1 throughput, schedule adherence and business share of new P1 work, with traffic lights.
WITH t AS (
  SELECT t.*, coalesce(t.priority IN ('P1', '🔴 P1'), false) AS p1,
         coalesce(lower(d.name) IN ('work', 'finance', 'learning'), false) AS business
  FROM tasks t LEFT JOIN domains d ON d.id = t.domain_id
), c AS (
  SELECT CAST(date_trunc('week', created_at) AS DATE) AS week_start,
         count(*) FILTER (WHERE p1) AS p1_created,
         count(*) FILTER (WHERE p1 AND business) AS business_p1
  FROM t GROUP BY 1
), f AS (
  SELECT CAST(date_trunc('week', completed_at) AS DATE) AS week_start,
         count(*) AS completed, count(*) FILTER (WHERE p1) AS p1_completed,
         count(*) FILTER (WHERE CAST(completed_at AS DATE) = focus_date) AS adherent
  FROM t WHERE completed_at IS NOT NULL GROUP BY 1
), w AS (
  SELECT coalesce(c.week_start, f.week_start) AS week_start,
         coalesce(p1_created, 0) AS p1_created, coalesce(p1_completed, 0) AS p1_completed,
         coalesce(completed, 0) AS completed, coalesce(adherent, 0) AS adherent,
         coalesce(business_p1, 0) AS business_p1
  FROM c FULL JOIN f ON c.week_start = f.week_start
), r AS (
  SELECT week_start, p1_created, p1_completed,
         CASE WHEN p1_created > 0 THEN p1_completed / p1_created END AS throughput,
         CASE WHEN completed > 0 THEN adherent / completed END AS adherence,
         CASE WHEN p1_created > 0 THEN business_p1 / p1_created END AS business_share
  FROM w
)
SELECT *,
  CASE WHEN throughput IS NULL THEN NULL WHEN throughput >= 0.8 THEN 'green'
       WHEN throughput >= 0.7 THEN 'yellow' ELSE 'red' END AS throughput_light,
  CASE WHEN adherence IS NULL THEN NULL WHEN adherence >= 0.7 THEN 'green'
       WHEN adherence >= 0.6 THEN 'yellow' ELSE 'red' END AS adherence_light,
  CASE WHEN business_share IS NULL THEN NULL WHEN business_share <= 0.8 THEN 'green'
       WHEN business_share <= 0.9 THEN 'yellow' ELSE 'red' END AS business_light
FROM r
