-- Task counts per venture name reached through the task's project.
SELECT CASE WHEN p.id IS NULL THEN 'No project' WHEN v.id IS NULL THEN 'No brand' ELSE v.name END AS brand,
       count(*) AS task_count
FROM tasks t LEFT JOIN projects p ON p.id = t.project_id LEFT JOIN ventures v ON v.id = p.venture_id
GROUP BY 1
