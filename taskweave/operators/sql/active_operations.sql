-- Operations started and not ended by 2025-01-15 00:00 UTC, with time so far and steps after the start.
WITH ev AS (
  SELECT correlation_id AS op, event_kind, ts, log_id, operation_type, context
  FROM service_logs
  WHERE event_kind IN ('start', 'step', 'complete', 'fail') AND correlation_id IS NOT NULL
    AND ts <= TIMESTAMPTZ '2025-01-15 00:00:00+00'
), st AS (
  SELECT op, ts AS s_ts, log_id AS s_id, operation_type, context FROM (
    SELECT *, row_number() OVER (PARTITION BY op ORDER BY ts, log_id) AS r
    FROM ev WHERE event_kind = 'start') WHERE r = 1
), ended AS (
  SELECT DISTINCT ev.op FROM ev JOIN st USING (op)
  WHERE ev.event_kind IN ('complete', 'fail') AND (ev.ts, ev.log_id) > (st.s_ts, st.s_id)
), steps AS (
  SELECT ev.op, count(*) AS n FROM ev JOIN st USING (op)
  WHERE ev.event_kind = 'step' AND (ev.ts, ev.log_id) > (st.s_ts, st.s_id)
  GROUP BY ev.op
)
SELECT st.op AS operation_id, operation_type,
       epoch_ms(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(s_ts) // 1000 AS duration_ms,
       coalesce(n, 0) AS steps_completed, context
FROM st LEFT JOIN steps USING (op)
WHERE st.op NOT IN (SELECT op FROM ended)
