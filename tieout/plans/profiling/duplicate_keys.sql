WITH versions AS (
    SELECT 'bank_statement' AS dataset, transaction_id AS id_value, copies, first_at, last_at
    FROM (
        SELECT * EXCLUDE (received_at), count(*) AS copies, min(received_at) AS first_at, max(received_at) AS last_at
        FROM bank_statement GROUP BY ALL
    )
    UNION ALL
    SELECT 'general_ledger', gl_transaction_id, copies, first_at, last_at
    FROM (
        SELECT * EXCLUDE (received_at), count(*) AS copies, min(received_at) AS first_at, max(received_at) AS last_at
        FROM general_ledger GROUP BY ALL
    )
)
SELECT dataset, id_value, sum(copies)::BIGINT AS occurrences, occurrences - 1 AS surplus, count(*) AS versions,
    min(first_at) AS first_received, max(last_at) AS last_received
FROM versions
GROUP BY dataset, id_value
HAVING occurrences > 1
