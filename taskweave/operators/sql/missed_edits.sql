-- Pages whose newest edit was exported after the cursor of the daily passes had gone by it.
WITH seen AS (
  SELECT *, date_trunc('day', exported_at - INTERVAL 1 MICROSECOND) + INTERVAL 1 DAY AS pass_time FROM page_versions
), cursors AS (
  SELECT pass_time, max(max(last_edited_time)) OVER (
    ORDER BY pass_time ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS cursor_at
  FROM seen GROUP BY pass_time
), marked AS (
  SELECT s.*, c.cursor_at, coalesce(s.last_edited_time >= c.cursor_at, true) AS fetched,
         max(last_edited_time) OVER (PARTITION BY id) AS newest,
         first_value(archived) OVER (
           PARTITION BY id ORDER BY last_edited_time DESC, exported_at DESC, export_file DESC) AS gone
  FROM seen s JOIN cursors c USING (pass_time)
)
SELECT id AS page_id, newest AS last_edited_time,
       min(exported_at) FILTER (last_edited_time = newest) AS exported_at,
       arg_min(cursor_at, exported_at) FILTER (last_edited_time = newest) AS cursor_at,
       max(last_edited_time) FILTER (fetched) AS last_fetched
FROM marked GROUP BY id, newest
HAVING NOT bool_or(fetched AND last_edited_time = newest) AND NOT bool_or(gone)
