-- Per area: completion ratio and mean hours from creation to completion.
SELECT lower(trim(area)) AS area, count(*) AS task_count,
       count(*) FILTER (WHERE status IN ('Done', '✅ Done', 'completed')) AS done,
       CAST(count(*) FILTER (WHERE status IN ('Done', '✅ Done', 'completed')) AS DOUBLE) / count(*) AS completion_ratio,
       avg((epoch_us(completed_at) - epoch_us(created_at)) / 3.6e9)
         FILTER (WHERE status IN ('Done', '✅ Done', 'completed') AND completed_at IS NOT NULL) AS mean_completion_hours
FROM tasks GROUP BY lower(trim(area))
