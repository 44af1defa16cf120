-- Per project key used by tasks: children and the project's name or Unknown(key).
SELECT t.project_id AS key_value, coalesce(p.name, 'Unknown(' || t.project_id || ')') AS label,
       count(*) AS children
FROM tasks t LEFT JOIN projects p ON p.id = t.project_id
WHERE t.project_id IS NOT NULL
GROUP BY t.project_id, p.name
