-- One row per finished operation: first start, first complete/fail after it, steps strictly between.
WITH ev AS (
  SELECT correlation_id AS op, event_kind, ts, log_id, operation_type, service, step_name
  FROM service_logs
  WHERE event_kind IN ('start', 'step', 'complete', 'fail') AND correlation_id IS NOT NULL
), st AS (
  SELECT op, ts AS s_ts, log_id AS s_id, operation_type, service FROM (
    SELECT *, row_number() OVER (PARTITION BY op ORDER BY ts, log_id) AS r
    FROM ev WHERE event_kind = 'start') WHERE r = 1
), en AS (
  SELECT op, ts AS e_ts, log_id AS e_id, event_kind AS e_kind FROM (
    SELECT ev.*, row_number() OVER (PARTITION BY ev.op ORDER BY ev.ts, ev.log_id) AS r
    FROM ev JOIN st USING (op)
    WHERE ev.event_kind IN ('complete', 'fail') AND (ev.ts, ev.log_id) > (st.s_ts, st.s_id)
  ) WHERE r = 1
), sp AS (
  SELECT * FROM st JOIN en USING (op)
), steps AS (
  SELECT sp.op,
         list({'step_name': ev.step_name,
               'offset_ms': (epoch_us(ev.ts) // 1000) - (epoch_us(sp.s_ts) // 1000)} ORDER BY ev.ts, ev.log_id) AS steps
  FROM sp JOIN ev ON ev.op = sp.op AND ev.event_kind = 'step'
   AND (ev.ts, ev.log_id) > (sp.s_ts, sp.s_id) AND (ev.ts, ev.log_id) < (sp.e_ts, sp.e_id)
  GROUP BY sp.op
)
SELECT sp.op AS operation_id, operation_type, service, s_ts AS started_at,
       (epoch_us(e_ts) // 1000) - (epoch_us(s_ts) // 1000) AS duration_ms,
       CAST(coalesce(len(steps), 0) AS INTEGER) AS total_steps,
       CASE WHEN e_kind = 'complete' THEN 'completed' ELSE 'failed' END AS result_status,
       coalesce(steps, []) AS steps
FROM sp LEFT JOIN steps USING (op)
