-- Project health verdict from completion, target date (as of 2025-01-15) and status.
WITH counts AS (
  SELECT project_id, count(*) AS total,
         count(*) FILTER (WHERE status IN ('Done', '✅ Done', 'completed')) AS done
  FROM tasks WHERE project_id IS NOT NULL GROUP BY project_id
), progress AS (
  SELECT p.id, p.status, p.target_date, coalesce(c.total, 0) AS total_tasks,
         CASE WHEN coalesce(c.total, 0) > 0
              THEN CAST((200 * CAST(c.done AS HUGEINT) + c.total) // (2 * c.total) AS BIGINT)
              ELSE 0 END AS completion_percentage
  FROM projects p LEFT JOIN counts c ON c.project_id = p.id
)
SELECT id, total_tasks, completion_percentage,
       CASE WHEN status IN ('Complete', '✅ Complete', 'completed') THEN 'completed'
            WHEN target_date < DATE '2025-01-15' THEN 'overdue'
            WHEN completion_percentage >= 75 THEN 'on_track'
            WHEN completion_percentage >= 50 THEN 'at_risk'
            ELSE 'behind' END AS health_status
FROM progress
