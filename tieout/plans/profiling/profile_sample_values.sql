WITH lines AS (
    SELECT 'bank_statement' AS dataset, row_number() OVER () AS sample_no,
        strftime(received_at, '%Y-%m-%d %H:%M:%S') AS received_at, COLUMNS(* EXCLUDE (received_at))::VARCHAR
    FROM (SELECT received_at, * EXCLUDE (received_at) FROM bank_statement ORDER BY ALL LIMIT 3)
), postings AS (
    SELECT 'general_ledger' AS dataset, row_number() OVER () AS sample_no,
        strftime(received_at, '%Y-%m-%d %H:%M:%S') AS received_at, COLUMNS(* EXCLUDE (received_at))::VARCHAR
    FROM (SELECT received_at, * EXCLUDE (received_at) FROM general_ledger ORDER BY ALL LIMIT 3)
)
FROM lines UNPIVOT INCLUDE NULLS (sample_value FOR column_name IN (COLUMNS(* EXCLUDE (dataset, sample_no))))
UNION ALL
FROM postings UNPIVOT INCLUDE NULLS (sample_value FOR column_name IN (COLUMNS(* EXCLUDE (dataset, sample_no))))
