-- Per service: run totals from run-summary lines, error rate, age of the last run and a status.
WITH r AS (
  SELECT service,
         count(*) FILTER (WHERE event_kind = 'run') AS runs,
         sum(coalesce(TRY_CAST(context['created'] AS BIGINT), 0)) FILTER (WHERE event_kind = 'run') AS created,
         sum(coalesce(TRY_CAST(context['updated'] AS BIGINT), 0)) FILTER (WHERE event_kind = 'run') AS updated,
         sum(coalesce(TRY_CAST(context['skipped'] AS BIGINT), 0)) FILTER (WHERE event_kind = 'run') AS skipped,
         sum(coalesce(TRY_CAST(context['errors'] AS BIGINT), 0)) FILTER (WHERE event_kind = 'run') AS errors,
         max(ts) FILTER (WHERE event_kind = 'run') AS last_run
  FROM service_logs GROUP BY service
), x AS (
  SELECT service, runs, coalesce(created, 0) AS created, coalesce(updated, 0) AS updated,
         coalesce(skipped, 0) AS skipped, coalesce(errors, 0) AS errors,
         coalesce(errors, 0) / greatest(runs, 1) AS rate,
         epoch_ms(TIMESTAMPTZ '2025-01-15 00:00:00+00') - epoch_us(last_run) // 1000 AS age, last_run
  FROM r
), y AS (
  SELECT *, age // 1000 AS s, age // 60000 AS mi, age // 3600000 AS h, age // 86400000 AS d FROM x
)
SELECT service, runs, created, updated, skipped, errors,
       floor(rate * 100 + 0.5) / 100 AS error_rate,
       CASE WHEN last_run IS NULL THEN 'never'
            WHEN d > 0 THEN d || 'd ' || h % 24 || 'h ' || mi % 60 || 'm'
            WHEN h > 0 THEN h || 'h ' || mi % 60 || 'm'
            WHEN mi > 0 THEN mi || 'm ' || s % 60 || 's'
            ELSE s || 's' END AS last_run_age,
       CASE WHEN rate > 0.3 THEN 'critical'
            WHEN last_run IS NOT NULL AND age > 300000 THEN 'degraded'
            WHEN rate > 0.1 THEN 'warning' ELSE 'healthy' END AS status
FROM y
