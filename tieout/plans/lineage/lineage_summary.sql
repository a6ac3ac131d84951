SELECT event_type, count(*) AS events, first(event_id ORDER BY event_ts DESC, run_id, seq, event_id) AS latest_event_id,
    max(event_ts) AS latest_ts
FROM (SELECT DISTINCT * FROM lineage_log)
GROUP BY ROLLUP (event_type)
