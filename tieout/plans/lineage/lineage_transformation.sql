SELECT 'bank_statement' AS dataset, 'drop_repeats' AS transformation_type, count(*) AS output_row_count
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM bank_statement)
UNION ALL
SELECT 'general_ledger' AS dataset, 'drop_repeats' AS transformation_type, count(*) AS output_row_count
FROM (SELECT DISTINCT * EXCLUDE (received_at) FROM general_ledger)
