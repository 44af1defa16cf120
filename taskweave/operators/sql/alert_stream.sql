-- The streamed alert feed: one alert per warn, error or fatal line (levels compared lower-cased).
SELECT log_id, ts, service, lower(level) AS level,
       CASE lower(level) WHEN 'warn' THEN '🟡 P2' ELSE '🔴 P1' END AS priority, 'Open' AS status,
       coalesce(correlation_id, 'N/A') AS correlation_id
FROM service_logs WHERE lower(level) IN ('warn', 'error', 'fatal')
