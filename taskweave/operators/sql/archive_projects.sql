WITH gone AS (SELECT id FROM projects WHERE status IN ('Complete', '✅ Complete', 'completed'))
SELECT 'projects' AS table_name, id AS row_id, id AS project_id, 'archived' AS action FROM gone
UNION ALL SELECT 'milestones', id, project_id, 'archived' FROM milestones WHERE project_id IN (FROM gone)
UNION ALL SELECT 'tasks', id, project_id, 'archived' FROM tasks WHERE project_id IN (FROM gone)
UNION ALL SELECT 'finance_entries', id, project_id, 'archived' FROM finance_entries WHERE project_id IN (FROM gone)
UNION ALL SELECT 'task_links', l.page_id, t.project_id, 'archived'
  FROM task_links l JOIN (SELECT DISTINCT id, project_id FROM tasks WHERE project_id IN (FROM gone)) t ON t.id = l.task_id
UNION ALL SELECT 'tasks', t.id, m.project_id, 'detached'
  FROM tasks t JOIN (SELECT DISTINCT id, project_id FROM milestones WHERE project_id IN (FROM gone)) m ON m.id = t.milestone_id
  WHERE t.project_id IS NULL OR t.project_id NOT IN (FROM gone)
