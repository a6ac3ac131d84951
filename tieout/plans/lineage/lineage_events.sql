WITH events AS (
    SELECT *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM (SELECT DISTINCT * FROM lineage_log)
)
SELECT event_id, run_id, event_type, event_ts,
    row_number() OVER (PARTITION BY run_id ORDER BY seq, event_id) AS step_no,
    parent_ids[1] AS first_parent, parent_ids[2] AS second_parent,
    CASE WHEN json_type(doc, '$.source_path') = 'VARCHAR' THEN doc ->> '$.source_path' END AS source_path,
    CASE WHEN json_type(doc, '$.column_count') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.column_count' AS INT) END AS column_count,
    CASE WHEN json_type(doc, '$.transformation_type') = 'VARCHAR' THEN doc ->> '$.transformation_type' END
        AS transformation_type,
    CASE WHEN json_type(doc, '$.validation_results.failed_rules') LIKE '%BIGINT'
        THEN try_cast(doc ->> '$.validation_results.failed_rules' AS INT) END AS failed_rules,
    try_cast((doc -> '$.match_results.match_rate')::VARCHAR AS DOUBLE) AS match_rate,
    CASE WHEN json_type(doc, '$.rule.name') = 'VARCHAR' THEN doc ->> '$.rule.name' END AS rule_name
FROM events
