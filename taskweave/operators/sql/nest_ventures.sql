-- Each venture with its domain record and its projects as a nested list ordered by name then id.
SELECT v.id, v.slug, v.name,
       CASE WHEN d.id IS NOT NULL THEN {'id': d.id, 'slug': d.slug, 'name': d.name} END AS domain,
       coalesce((SELECT list({'id': p.id, 'name': p.name, 'status': p.status} ORDER BY p.name, p.id)
                 FROM projects p WHERE p.venture_id = v.id), []) AS projects
FROM ventures v LEFT JOIN domains d ON d.id = v.primary_domain_id
