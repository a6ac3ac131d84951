SELECT 'bank_statement' AS dataset, 'parquet' AS source_type,
    (SELECT count(*) FROM (DESCRIBE bank_statement)) AS column_count, count(*) AS record_count
FROM bank_statement
UNION ALL
SELECT 'general_ledger' AS dataset, 'parquet' AS source_type,
    (SELECT count(*) FROM (DESCRIBE general_ledger)) AS column_count, count(*) AS record_count
FROM general_ledger
UNION ALL
SELECT 'manual_entries' AS dataset, 'parquet' AS source_type,
    (SELECT count(*) FROM (DESCRIBE manual_entries)) AS column_count, count(*) AS record_count
FROM manual_entries
