-- Open tasks per day and slot for the week from 2025-01-15, zero-filled, over a capacity of 3.
WITH grid AS (
  SELECT CAST(DATE '2025-01-15' + CAST(d.i AS INTEGER) AS DATE) AS date, s.slot, s.o
  FROM range(7) d(i),
       (VALUES ('Morning Routine', 1), ('Deep Work Block 1', 2), ('Admin Block 1', 3),
               ('Recharge & Rest', 4), ('Deep Work Block 2', 5), ('Admin Block 2', 6),
               ('Shutdown Routine', 7)) s(slot, o)
), open_tasks AS (
  SELECT focus_date, regexp_replace(focus_slot, '^[\x{2190}-\x{2BFF}\x{1F000}-\x{1FAFF}]\x{FE0F}?\s', '') AS slot
  FROM tasks
  WHERE status IS NOT NULL AND status NOT IN ('Done', '✅ Done', 'completed', 'on_hold', '⏸️ On Hold')
), n AS (
  SELECT g.date, g.slot, count(o.slot) AS task_count
  FROM grid g LEFT JOIN open_tasks o ON o.focus_date = g.date AND o.slot = g.slot
  GROUP BY g.date, g.slot
)
SELECT date, slot, task_count, task_count > 3 AS overloaded FROM n
