WITH events AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM (SELECT DISTINCT * FROM lineage_log)
)
SELECT run_id, count(*) AS events, min(event_ts) AS started_at, max(event_ts) AS ended_at,
    first(event_type ORDER BY seq DESC, event_id) AS last_event_type,
    count(*) FILTER (
        event_type = 'VALIDATION' AND try_cast((doc -> '$.validation_results.failed_rules')::VARCHAR AS DOUBLE) > 0
    ) AS failed_validations,
    bool_or(event_type = 'RECONCILIATION') AS reconciled
FROM events
GROUP BY ALL
