-- Each operation's first start, the first end within a day of it, and the steps until then.
WITH begins AS (
  SELECT correlation_id AS op, min_by({'t': ts, 'i': log_id, 'type': operation_type, 'service': service}, (ts, log_id)) AS b
  FROM service_logs WHERE event_kind = 'start' AND correlation_id IS NOT NULL GROUP BY 1
), during AS (
  SELECT op, event_kind, ts, log_id, step_name FROM service_logs JOIN begins ON op = correlation_id
  WHERE (ts, log_id) > (b.t, b.i) AND ts <= b.t + INTERVAL 24 HOUR
), ends AS (
  SELECT op, min_by({'t': ts, 'i': log_id, 'kind': event_kind}, (ts, log_id)) AS e
  FROM during WHERE event_kind IN ('complete', 'fail') GROUP BY op
), steps AS (
  SELECT op, list(step_name ORDER BY ts, log_id) AS names FROM during LEFT JOIN ends USING (op)
  WHERE event_kind = 'step' AND (e IS NULL OR (ts, log_id) < (e.t, e.i)) GROUP BY op
)
SELECT op AS operation_id, b.type AS operation_type, b.service AS service, b.t AS started_at, e.t AS ended_at,
       CASE e.kind WHEN 'complete' THEN 'completed' WHEN 'fail' THEN 'failed' ELSE 'abandoned' END AS outcome,
       coalesce(len(names), 0) AS steps, names[-1] AS last_step
FROM begins LEFT JOIN ends USING (op) LEFT JOIN steps USING (op)
WHERE e IS NOT NULL OR (SELECT max(ts) FROM service_logs) > b.t + INTERVAL 24 HOUR
