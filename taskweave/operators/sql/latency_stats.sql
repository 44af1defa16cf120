-- Per service over its last 100 calls: count, min, max, rounded mean, index percentiles.
WITH last AS (
  SELECT service, duration_ms,
         row_number() OVER (PARTITION BY service ORDER BY ts DESC, log_id DESC) AS r
  FROM service_logs WHERE event_kind = 'call'
), agg AS (
  SELECT service, count(duration_ms) AS n, min(duration_ms) AS mn, max(duration_ms) AS mx,
         avg(duration_ms) AS mean, list(duration_ms ORDER BY duration_ms) FILTER (WHERE duration_ms IS NOT NULL) AS sorted
  FROM last WHERE r <= 100 GROUP BY service
)
SELECT service, n AS count, mn AS min, mx AS max, CAST(floor(mean + 0.5) AS BIGINT) AS avg,
       sorted[CAST(floor(n * 50 / 100) AS BIGINT) + 1] AS p50,
       sorted[CAST(floor(n * 95 / 100) AS BIGINT) + 1] AS p95,
       sorted[CAST(floor(n * 99 / 100) AS BIGINT) + 1] AS p99
FROM agg
