-- Per ledger project: typed totals, last activity and return on expense (half away from zero).
WITH sums AS (
  SELECT project_id,
         CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(entry_type)) = 'budget'), 0) AS DECIMAL(28,2)) AS budget,
         CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(entry_type)) = 'expense'), 0) AS DECIMAL(28,2)) AS expense,
         CAST(coalesce(sum(amount) FILTER (WHERE lower(trim(entry_type)) = 'revenue'), 0) AS DECIMAL(28,2)) AS revenue,
         max(occurred_on) AS last_activity
  FROM finance_entries GROUP BY project_id
)
SELECT s.project_id, p.name AS project_name, s.budget, s.expense, s.revenue, s.last_activity,
       CASE WHEN expense <> 0 THEN
         CAST(sign(CAST((revenue - expense) * 100 AS HUGEINT)) * sign(CAST(expense * 100 AS HUGEINT))
              * ((2 * abs(100 * CAST((revenue - expense) * 100 AS HUGEINT)) + abs(CAST(expense * 100 AS HUGEINT)))
                 // (2 * abs(CAST(expense * 100 AS HUGEINT)))) AS BIGINT)
       END AS roi_percentage
FROM sums s LEFT JOIN projects p ON p.id = s.project_id
