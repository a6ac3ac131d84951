WITH events AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM (SELECT DISTINCT * FROM lineage_log)
), links AS (
    SELECT *, unnest(parent_ids) AS parent, generate_subscripts(parent_ids, 1) AS place FROM events
)
SELECT event_id, 'unknown_parent' AS finding FROM links ANTI JOIN events p ON parent = p.event_id
UNION
SELECT e.event_id, 'before_parent' FROM links e JOIN events p ON parent = p.event_id WHERE e.event_ts < p.event_ts
UNION
SELECT event_id, 'bad_payload' FROM events WHERE json_type(doc) IS DISTINCT FROM 'OBJECT'
UNION
SELECT event_id, 'seq_gap' FROM events e ANTI JOIN events p ON e.run_id = p.run_id AND e.seq = p.seq + 1 WHERE seq > 1
UNION
SELECT e.event_id, 'count_mismatch'
FROM links e JOIN events p ON parent = p.event_id
WHERE e.event_type = 'RECONCILIATION' AND place <= 2
    AND try_cast((e.doc -> ('$.match_results.total_records_source' || place))::VARCHAR AS DOUBLE) <> p.record_count
