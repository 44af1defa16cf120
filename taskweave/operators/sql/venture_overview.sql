-- Per venture: its domain's name, projects and tasks counted by venture_id.
SELECT v.id AS venture_id, v.name AS venture_name, v.slug AS venture_slug, d.name AS domain_name,
       (SELECT count(DISTINCT p.id) FROM projects p WHERE p.venture_id = v.id) AS project_count,
       (SELECT count(DISTINCT t.id) FROM tasks t WHERE t.venture_id = v.id) AS task_count,
       (SELECT count(DISTINCT t.id) FROM tasks t WHERE t.venture_id = v.id
          AND t.status IN ('Done', '✅ Done', 'completed')) AS completed_tasks,
       (SELECT count(DISTINCT t.id) FROM tasks t WHERE t.venture_id = v.id AND t.priority IN ('P1', '🔴 P1')) AS p1_tasks,
       (SELECT count(DISTINCT t.id) FROM tasks t WHERE t.venture_id = v.id AND t.priority IN ('P2', '🟡 P2')) AS p2_tasks,
       (SELECT count(DISTINCT t.id) FROM tasks t WHERE t.venture_id = v.id AND t.priority IN ('P3', '🟢 P3')) AS p3_tasks,
       v.is_active AS active
FROM ventures v LEFT JOIN domains d ON d.id = v.primary_domain_id
