-- Today's personal focus list.
SELECT t.id, t.title, t.priority, t.status, 'personal' AS category
FROM tasks t LEFT JOIN domains d ON d.id = t.domain_id
WHERE t.focus_date = DATE '2025-01-15'
  AND (t.status IS NULL OR t.status NOT IN ('Done', '✅ Done', 'completed'))
  AND (d.name IS NULL OR d.name NOT IN ('work', 'finance', 'learning'))
