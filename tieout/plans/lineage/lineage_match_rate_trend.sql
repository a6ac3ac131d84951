WITH events AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM (SELECT DISTINCT * FROM lineage_log)
), rated AS (
    SELECT *, try_cast((doc -> '$.match_results.match_rate')::VARCHAR AS DOUBLE) AS match_rate,
        row_number() OVER (PARTITION BY dataset ORDER BY event_ts, run_id, seq, event_id) AS place
    FROM events
    WHERE event_type = 'RECONCILIATION' AND dataset IS NOT NULL AND match_rate IS NOT NULL
)
SELECT event_id, dataset, event_ts, match_rate, lag(match_rate) OVER feed AS previous_rate,
    place - coalesce(max(place) FILTER (match_rate >= 0.9) OVER feed, 0) AS runs_below,
    lead(place) OVER feed IS NULL AS is_latest
FROM rated
WINDOW feed AS (PARTITION BY dataset ORDER BY place)
