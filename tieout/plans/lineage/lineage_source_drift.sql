WITH events AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM (SELECT DISTINCT * FROM lineage_log)
), loads AS (
    SELECT *, nullif((doc -> '$.column_count')::VARCHAR, 'null') AS column_count,
        nullif((doc -> '$.source_type')::VARCHAR, 'null') AS source_type
    FROM events
    WHERE event_type = 'SOURCE' AND dataset IS NOT NULL
)
SELECT event_id, dataset, lag(event_id) OVER feed AS previous_event_id, record_count,
    lag(record_count) OVER feed AS previous_count, record_count / nullif(previous_count, 0) AS count_ratio,
    column_count <> lag(column_count) OVER feed AS columns_changed,
    source_type <> lag(source_type) OVER feed AS format_changed
FROM loads
WINDOW feed AS (PARTITION BY dataset ORDER BY event_ts, run_id, seq, event_id)
QUALIFY previous_event_id IS NOT NULL
