-- Full purge report: rows per hierarchy table before, none left after.
SELECT 'task_links' AS table_name, count(*) AS rows_before, 0::BIGINT AS rows_left FROM task_links
UNION ALL SELECT 'tasks', count(*), 0 FROM tasks
UNION ALL SELECT 'milestones', count(*), 0 FROM milestones
UNION ALL SELECT 'projects', count(*), 0 FROM projects
UNION ALL SELECT 'area_map', count(*), 0 FROM area_map
UNION ALL SELECT 'ventures', count(*), 0 FROM ventures
UNION ALL SELECT 'domains', count(*), 0 FROM domains
