-- Projects no task refers to.
SELECT p.id, p.name FROM projects p
WHERE NOT EXISTS (SELECT 1 FROM tasks t WHERE t.project_id = p.id)
