-- Free places are listed one by one, and the n-th task of a person gets the n-th of them.
WITH live AS (
  SELECT id, due_date, focus_date, coalesce(lower(trim(assignee)), '') AS person,
         CASE WHEN priority IN ('P1', '🔴 P1') THEN 1 WHEN priority IN ('P2', '🟡 P2') THEN 2
              WHEN priority IN ('P3', '🟢 P3') THEN 3 ELSE 4 END AS urgency,
         list_position(['Deep Work Block 1', 'Admin Block 1', 'Deep Work Block 2', 'Admin Block 2'],
                       replace(replace(focus_slot, '🎯 ', ''), '📋 ', '')) AS block
  FROM tasks
  WHERE status NOT IN ('Done', '✅ Done', 'completed', 'on_hold', '⏸️ On Hold')
), planned AS (
  SELECT person, id, row_number() OVER (PARTITION BY person ORDER BY urgency, due_date NULLS LAST, id) AS n
  FROM live WHERE focus_date IS NULL OR focus_date < DATE '2025-01-15'
), taken AS (
  SELECT DISTINCT person, focus_date AS day, block FROM live
  WHERE focus_date >= DATE '2025-01-15' AND block IS NOT NULL
), size AS (
  SELECT person, max(n) + (SELECT count(*) FROM taken t WHERE t.person = p.person) AS places
  FROM planned p GROUP BY person
), place AS (
  SELECT person, unnest(range(places)) AS i FROM size
), free AS (
  SELECT person, DATE '2025-01-15' + CAST(i // 4 AS INTEGER) AS day, i % 4 + 1 AS block,
         row_number() OVER (PARTITION BY person ORDER BY i) AS n
  FROM place p
  WHERE NOT EXISTS (SELECT 1 FROM taken t WHERE t.person = p.person AND t.block = i % 4 + 1
                    AND t.day = DATE '2025-01-15' + CAST(i // 4 AS INTEGER))
)
SELECT id, day AS focus_date,
       ['Deep Work Block 1', 'Admin Block 1', 'Deep Work Block 2', 'Admin Block 2'][block] AS focus_slot
FROM planned JOIN free USING (person, n)
