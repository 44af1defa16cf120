-- Each domain with its ventures as a nested list ordered by name then id.
SELECT d.id, d.slug, d.name,
       coalesce((SELECT list({'id': v.id, 'slug': v.slug, 'name': v.name} ORDER BY v.name, v.id)
                 FROM ventures v WHERE v.primary_domain_id = d.id), []) AS ventures
FROM domains d
