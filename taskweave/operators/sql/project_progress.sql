-- Per project: task completion and return on budget, rounded half away from zero in exact integers.
WITH counts AS (
  SELECT project_id, count(*) AS total,
         count(*) FILTER (WHERE status IN ('Done', '✅ Done', 'completed')) AS done
  FROM tasks WHERE project_id IS NOT NULL GROUP BY project_id
), base AS (
  SELECT p.*, v.name AS venture_name, d.name AS domain_name,
         coalesce(c.total, 0) AS total_tasks, coalesce(c.done, 0) AS completed_tasks
  FROM projects p
  LEFT JOIN ventures v ON v.id = p.venture_id
  LEFT JOIN domains d ON d.id = p.domain_id
  LEFT JOIN counts c ON c.project_id = p.id
)
SELECT id, name AS project_name, venture_name, domain_name, status, priority, start_date,
       target_date, total_tasks, completed_tasks,
       CASE WHEN total_tasks > 0
            THEN CAST((200 * CAST(completed_tasks AS HUGEINT) + total_tasks) // (2 * total_tasks) AS BIGINT)
            ELSE 0 END AS completion_percentage,
       budget, budget_spent, revenue_generated,
       CASE WHEN budget > 0 AND revenue_generated > 0 THEN
         CAST(sign(100 * (CAST(revenue_generated * 100 AS HUGEINT) - CAST(budget_spent * 100 AS HUGEINT)))
              * ((2 * abs(100 * (CAST(revenue_generated * 100 AS HUGEINT) - CAST(budget_spent * 100 AS HUGEINT)))
                  + CAST(budget * 100 AS HUGEINT)) // (2 * CAST(budget * 100 AS HUGEINT))) AS BIGINT)
       ELSE 0 END AS roi_percentage
FROM base
