-- Per sync-run line: counters from context, success rate and alert level.
WITH r AS (
  SELECT log_id, service, ts,
         coalesce(TRY_CAST(context['created'] AS BIGINT), 0) AS c,
         coalesce(TRY_CAST(context['updated'] AS BIGINT), 0) AS u,
         coalesce(TRY_CAST(context['skipped'] AS BIGINT), 0) AS s,
         coalesce(TRY_CAST(context['errors'] AS BIGINT), 0) AS e
  FROM service_logs WHERE event_kind = 'run'
)
SELECT log_id, service, ts, c + u + s + e AS pages_processed, c + u AS tasks_written,
       s AS pages_skipped, e AS errors_count,
       CASE WHEN c + u + s + e > 0
            THEN CAST((200 * CAST(c + u + s AS HUGEINT) + (c + u + s + e)) // (2 * (c + u + s + e)) AS BIGINT) END AS success_rate,
       CASE WHEN e = 0 THEN 'none' WHEN e * 5 > c + u + s + e THEN 'escalated' ELSE 'raised' END AS alert
FROM r
