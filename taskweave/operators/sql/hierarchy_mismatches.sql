-- Tasks whose area differs, NULL-safe, from their project's area.
SELECT t.id AS task_id, t.project_id, t.area AS task_area, p.area AS project_area
FROM tasks t JOIN projects p ON p.id = t.project_id
WHERE t.area IS DISTINCT FROM p.area
