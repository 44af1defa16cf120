WITH t AS (
  SELECT domain_id, created_at AT TIME ZONE 'UTC' AS made, due_date,
    CASE WHEN status IN ('Done', '✅ Done', 'completed') THEN coalesce(completed_at, updated_at) AT TIME ZONE 'UTC' END AS done
  FROM tasks
), weeks AS (
  SELECT domain_id, CAST(unnest(generate_series(date_trunc('week', min(made)), TIMESTAMP '2025-01-06', INTERVAL 7 DAY)) AS DATE) AS week_start
  FROM t GROUP BY domain_id
)
SELECT w.domain_id, w.week_start, any_value(d.name) AS domain,
  count(*) FILTER (made >= week_start AND made < week_start + 7) AS created,
  count(*) FILTER (done >= week_start AND done < week_start + 7) AS completed,
  count(*) FILTER (made < week_start + 7 AND (done IS NULL OR done >= week_start + 7)) AS open_at_end,
  count(*) FILTER (made < week_start + 7 AND (done IS NULL OR done >= week_start + 7) AND due_date < week_start + 7) AS overdue_at_end
FROM weeks w JOIN t ON t.domain_id IS NOT DISTINCT FROM w.domain_id
LEFT JOIN (SELECT DISTINCT id, name FROM domains) d ON d.id = w.domain_id
GROUP BY w.domain_id, w.week_start
