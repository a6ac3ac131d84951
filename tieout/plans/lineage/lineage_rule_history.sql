WITH events AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM (SELECT DISTINCT * FROM lineage_log)
), elements AS (
    SELECT *, unnest(results) AS result, generate_subscripts(results, 1) AS place
    FROM (SELECT *, json_extract(doc, '$.validation_results.rule_results[*]') AS results FROM events)
    WHERE event_type = 'VALIDATION'
), checks AS (
    SELECT *, CASE WHEN json_type(result, '$.rule_name') = 'VARCHAR' THEN result ->> '$.rule_name' END AS rule_name,
        CASE WHEN json_type(result, '$.passed') = 'BOOLEAN' THEN (result ->> '$.passed') = 'true' END AS passed,
        CASE WHEN json_type(result, '$.violations') LIKE '%BIGINT'
            THEN try_cast(result ->> '$.violations' AS BIGINT) END AS violations
    FROM elements
)
SELECT dataset, rule_name, count(*) AS checks, count(*) FILTER (NOT passed) AS failures,
    count(result ->> '$.error') AS errors, coalesce(sum(violations), 0)::BIGINT AS total_violations,
    max(event_ts) AS last_checked_at, first(passed ORDER BY event_ts DESC, run_id, seq, event_id, place) AS last_passed
FROM checks
GROUP BY ALL
