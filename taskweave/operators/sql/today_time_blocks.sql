-- Every slot of the day with today's open tasks and a listing by priority text, title, id.
WITH slots(slot, slot_order) AS (VALUES ('Morning Routine', 1), ('Deep Work Block 1', 2),
  ('Admin Block 1', 3), ('Recharge & Rest', 4), ('Deep Work Block 2', 5), ('Admin Block 2', 6),
  ('Shutdown Routine', 7)),
today AS (
  SELECT t.*, v.name AS venture_name FROM tasks t LEFT JOIN ventures v ON v.id = t.venture_id
  WHERE t.focus_date = DATE '2025-01-15' AND t.status IS NOT NULL
    AND t.status NOT IN ('Done', '✅ Done', 'completed', 'on_hold', '⏸️ On Hold')
)
SELECT s.slot, CAST(s.slot_order AS INTEGER) AS slot_order, count(today.id) AS task_count,
       string_agg(today.title || ' (' || today.venture_name || ')', ', '
                  ORDER BY today.priority NULLS LAST, today.title, today.id)
         FILTER (WHERE today.venture_name IS NOT NULL) AS tasks
FROM slots s LEFT JOIN today ON today.focus_slot = s.slot
GROUP BY s.slot, s.slot_order
