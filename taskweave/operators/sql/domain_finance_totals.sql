-- Per domain: summed project money; net profit taken before the zero fill.
WITH sums AS (
  SELECT domain_id, count(*) AS n, sum(budget) AS b, sum(budget_spent) AS s,
         sum(revenue_generated) AS r
  FROM projects WHERE domain_id IS NOT NULL GROUP BY domain_id
)
SELECT d.id AS domain_id, d.name AS domain_name, coalesce(n, 0) AS project_count,
       CAST(coalesce(b, 0) AS DECIMAL(28,2)) AS total_budget,
       CAST(coalesce(s, 0) AS DECIMAL(28,2)) AS total_spent,
       CAST(coalesce(r, 0) AS DECIMAL(28,2)) AS total_revenue,
       CAST(coalesce(r - s, 0) AS DECIMAL(28,2)) AS net_profit
FROM domains d LEFT JOIN sums ON sums.domain_id = d.id
