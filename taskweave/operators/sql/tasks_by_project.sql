-- Task counts per project id with project and brand labels.
SELECT t.project_id,
       CASE WHEN t.project_id IS NULL THEN 'No project' WHEN p.id IS NULL THEN 'Unknown project'
            ELSE p.name END AS project_name,
       coalesce(v.name, 'No brand') AS brand, count(*) AS task_count
FROM tasks t LEFT JOIN projects p ON p.id = t.project_id LEFT JOIN ventures v ON v.id = p.venture_id
GROUP BY t.project_id, p.id, p.name, v.name
