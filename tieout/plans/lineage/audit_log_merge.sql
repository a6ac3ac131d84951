SELECT event_ts::DATE AS event_date, event_type, count(DISTINCT event_id) AS events, count(DISTINCT run_id) AS runs,
    min(event_ts) AS first_ts, max(event_ts) AS last_ts
FROM lineage_log
GROUP BY ALL
