WITH calls AS (
  SELECT service, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, list_sort(list(duration_ms)) AS ms
  FROM service_logs WHERE event_kind = 'call' AND duration_ms IS NOT NULL AND ts IS NOT NULL GROUP BY ALL
), days AS (
  SELECT service, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS lines,
    count(*) FILTER (lower(level) IN ('error', 'fatal')) AS errors,
    count(*) FILTER (event_kind = 'call') AS calls,
    count(*) FILTER (event_kind = 'call' AND NOT success) AS failed_calls
  FROM service_logs WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT d.service, d.day, lines, errors, calls, failed_calls,
  CAST(floor(list_sum(ms) / len(ms) + 0.5) AS BIGINT) AS avg_ms,
  ms[len(ms) * 50 // 100 + 1] AS p50_ms, ms[len(ms) * 95 // 100 + 1] AS p95_ms, ms[len(ms) * 99 // 100 + 1] AS p99_ms
FROM days d LEFT JOIN calls c ON d.day = c.day AND d.service IS NOT DISTINCT FROM c.service
