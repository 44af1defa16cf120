-- Projects with both parents, and the parents' names.
SELECT p.*, d.name AS domain_name, v.name AS venture_name
FROM projects p JOIN domains d ON d.id = p.domain_id JOIN ventures v ON v.id = p.venture_id
