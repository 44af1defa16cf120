-- Case-insensitive repeated project names and the occurrences after the first.
SELECT lower(name) AS name_key, count(*) - 1 AS extra
FROM projects WHERE name IS NOT NULL GROUP BY lower(name) HAVING count(*) > 1
