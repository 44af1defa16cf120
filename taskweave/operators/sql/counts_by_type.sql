-- Row count per event kind (NULL included) and the grand total.
SELECT event_kind AS value, false AS is_total, count(*) AS row_count FROM service_logs GROUP BY event_kind
UNION ALL SELECT NULL, true, count(*) FROM service_logs
