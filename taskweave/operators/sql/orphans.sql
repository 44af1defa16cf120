-- Tasks with a NULL project key, and tasks whose key matches no project.
SELECT id, 'null_key' AS issue, project_id AS fk_value FROM tasks WHERE project_id IS NULL
UNION ALL
SELECT t.id, 'dangling_key', t.project_id FROM tasks t
WHERE t.project_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM projects p WHERE p.id = t.project_id)
