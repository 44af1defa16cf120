-- Per service: latest call duration, rounded means of the last 10 and the 10 before, and a trend.
WITH c AS (
  SELECT service, duration_ms,
         row_number() OVER (PARTITION BY service ORDER BY ts DESC, log_id DESC) AS r,
         count(*) OVER (PARTITION BY service) AS n
  FROM service_logs WHERE event_kind = 'call'
), m AS (
  SELECT service, max(n) AS n,
         max(duration_ms) FILTER (WHERE r = 1) AS latest,
         CAST(floor(avg(duration_ms) FILTER (WHERE r <= 10) + 0.5) AS BIGINT) AS ra,
         CAST(floor(avg(duration_ms) FILTER (WHERE r > 10 AND r <= 20) + 0.5) AS BIGINT) AS pa
  FROM c GROUP BY service
)
SELECT service, latest, ra AS recent_avg, pa AS prior_avg,
       CASE WHEN n <= 10 OR pa IS NULL THEN 'stable'
            WHEN pa = 0 THEN CASE WHEN ra > 0 THEN 'increasing' WHEN ra < 0 THEN 'decreasing' ELSE 'stable' END
            WHEN (ra - pa) * 100.0 / pa > 10 THEN 'increasing'
            WHEN (ra - pa) * 100.0 / pa < -10 THEN 'decreasing'
            ELSE 'stable' END AS trend
FROM m
