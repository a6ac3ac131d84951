WITH RECURSIVE events AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM (SELECT DISTINCT * FROM lineage_log)
), links AS (
    SELECT event_id AS child, unnest(parent_ids) AS parent FROM events
), checked AS (
    SELECT unnest(parent_ids) AS event_id FROM events
    WHERE event_type = 'VALIDATION' AND try_cast((doc -> '$.validation_results.failed_rules')::VARCHAR AS DOUBLE) > 0
), reached(event_id, suspect, distance) USING KEY (event_id, suspect) AS (
    SELECT event_id, event_id, 0 FROM events SEMI JOIN checked USING (event_id)
    UNION ALL
    SELECT DISTINCT child, r.suspect, r.distance + 1
    FROM reached r JOIN links ON parent = r.event_id
    ANTI JOIN recurring.reached known ON known.event_id = child AND known.suspect = r.suspect
)
SELECT event_id, event_type, min(distance) AS hops, first(suspect ORDER BY distance, suspect) AS suspect_event_id
FROM reached JOIN events USING (event_id)
GROUP BY ALL
