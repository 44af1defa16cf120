-- The ten newest tasks with project, brand and milestone labels.
WITH newest AS (SELECT * FROM tasks ORDER BY created_at DESC, id ASC LIMIT 10)
SELECT n.id, n.title, n.created_at, coalesce(p.name, 'No project') AS project,
       coalesce(v.name, 'Unassigned') AS brand, coalesce(m.name, 'No milestone') AS milestone
FROM newest n
LEFT JOIN projects p ON p.id = n.project_id
LEFT JOIN ventures v ON v.id = p.venture_id
LEFT JOIN milestones m ON m.id = n.milestone_id
