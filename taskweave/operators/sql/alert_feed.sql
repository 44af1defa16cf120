-- Alerts for warn, error and fatal lines (levels compared lower-cased).
SELECT log_id, ts, service, lower(level) AS level,
       CASE lower(level) WHEN 'warn' THEN '🟡 P2' ELSE '🔴 P1' END AS priority, 'Open' AS status,
       coalesce(correlation_id, 'N/A') AS correlation_id,
       CASE lower(level) WHEN 'warn' THEN '⚠️' WHEN 'error' THEN '🚨' ELSE '💥' END
         || ' ' || upper(level) || ': ' || message AS title
FROM service_logs WHERE lower(level) IN ('warn', 'error', 'fatal')
