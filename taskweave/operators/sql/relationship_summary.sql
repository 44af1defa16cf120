-- One-row profile of tasks.project_id: project count, distinct keys used, tasks without a key.
SELECT (SELECT count(*) FROM projects) AS parent_count,
       count(DISTINCT project_id) AS distinct_keys,
       count(*) FILTER (WHERE project_id IS NULL) AS children_without_key
FROM tasks
