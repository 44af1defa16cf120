-- Domain net profit with return on spend (half away from zero, exact) and a label.
WITH sums AS (
  SELECT domain_id, sum(budget_spent) AS s, sum(revenue_generated) AS r
  FROM projects WHERE domain_id IS NOT NULL GROUP BY domain_id
), totals AS (
  SELECT d.id AS domain_id, coalesce(s, 0) AS spent, coalesce(r - s, 0) AS net
  FROM domains d LEFT JOIN sums ON sums.domain_id = d.id
)
SELECT domain_id, CAST(net AS DECIMAL(28,2)) AS net_profit,
       CASE WHEN spent > 0 THEN
         CAST(sign(CAST(net * 100 AS HUGEINT)) * ((2 * abs(100 * CAST(net * 100 AS HUGEINT)) + CAST(spent * 100 AS HUGEINT))
              // (2 * CAST(spent * 100 AS HUGEINT))) AS BIGINT)
       ELSE 0 END AS roi_percentage,
       CASE WHEN net > 10000 THEN '🟢 High Performer' WHEN net > 0 THEN '🟡 Profitable'
            WHEN net = 0 THEN '⚪ Break Even' ELSE '🔴 Loss Making' END AS performance_status
FROM totals
