WITH RECURSIVE events AS (
    SELECT DISTINCT * FROM lineage_log
), links AS (
    SELECT event_id AS child, unnest(parent_ids) AS parent FROM events
), reached(event_id, source_event_id, hops) USING KEY (event_id, source_event_id) AS (
    SELECT event_id, event_id, 0 FROM events WHERE event_type = 'SOURCE'
    UNION ALL
    SELECT DISTINCT child, r.source_event_id, r.hops + 1
    FROM reached r JOIN links ON parent = r.event_id
    ANTI JOIN recurring.reached known ON known.event_id = child AND known.source_event_id = r.source_event_id
)
SELECT r.event_id, source_event_id, s.dataset AS source_dataset, hops
FROM reached r JOIN events e ON e.event_id = r.event_id JOIN events s ON s.event_id = source_event_id
WHERE e.event_type = 'RECONCILIATION'
