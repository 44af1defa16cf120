-- Per domain: children counted through their own domain column.
SELECT d.id AS domain_id, d.name AS domain_name, d.slug AS domain_slug,
       (SELECT count(DISTINCT v.id) FROM ventures v WHERE v.primary_domain_id = d.id) AS venture_count,
       (SELECT count(DISTINCT p.id) FROM projects p WHERE p.domain_id = d.id) AS project_count,
       (SELECT count(DISTINCT t.id) FROM tasks t WHERE t.domain_id = d.id) AS task_count,
       (SELECT count(DISTINCT t.id) FROM tasks t WHERE t.domain_id = d.id
          AND t.status IN ('Done', '✅ Done', 'completed')) AS completed_tasks,
       (SELECT count(DISTINCT t.id) FROM tasks t WHERE t.domain_id = d.id AND t.priority IN ('P1', '🔴 P1')) AS p1_tasks,
       (SELECT count(DISTINCT t.id) FROM tasks t WHERE t.domain_id = d.id AND t.priority IN ('P2', '🟡 P2')) AS p2_tasks,
       (SELECT count(DISTINCT t.id) FROM tasks t WHERE t.domain_id = d.id AND t.priority IN ('P3', '🟢 P3')) AS p3_tasks,
       d.is_active AS active
FROM domains d
