SELECT * FROM lineage_log ORDER BY event_ts DESC, run_id, seq, event_id LIMIT 1
