SELECT 'bank_statement' AS dataset, count(*) AS total_rows,
    (SELECT count(*) FROM (DESCRIBE bank_statement)) AS column_count
FROM bank_statement
UNION ALL
SELECT 'general_ledger' AS dataset, count(*) AS total_rows,
    (SELECT count(*) FROM (DESCRIBE general_ledger)) AS column_count
FROM general_ledger
UNION ALL
SELECT 'cash_statement' AS dataset, count(*) AS total_rows,
    (SELECT count(*) FROM (DESCRIBE cash_statement)) AS column_count
FROM cash_statement
UNION ALL
SELECT 'cash_book' AS dataset, count(*) AS total_rows,
    (SELECT count(*) FROM (DESCRIBE cash_book)) AS column_count
FROM cash_book
UNION ALL
SELECT 'manual_entries' AS dataset, count(*) AS total_rows,
    (SELECT count(*) FROM (DESCRIBE manual_entries)) AS column_count
FROM manual_entries
