-- Open tasks per focus day for the seven days from 2025-01-15.
WITH days AS (SELECT CAST(DATE '2025-01-15' + CAST(i AS INTEGER) AS DATE) AS date FROM range(7) r(i)),
open_tasks AS (
  SELECT * FROM tasks WHERE status IS NOT NULL
    AND status NOT IN ('Done', '✅ Done', 'completed', 'on_hold', '⏸️ On Hold')
)
SELECT days.date, rpad(dayname(days.date), 9, ' ') AS day_name, count(o.id) AS task_count,
       count(o.id) FILTER (WHERE o.priority IN ('P1', '🔴 P1')) AS p1_count,
       count(o.id) FILTER (WHERE o.priority IN ('P2', '🟡 P2')) AS p2_count,
       count(o.id) FILTER (WHERE o.priority IN ('P3', '🟢 P3')) AS p3_count
FROM days LEFT JOIN open_tasks o ON o.focus_date = days.date
GROUP BY days.date
