WITH layouts AS (
    SELECT 'bank_statement' AS dataset, column_name, row_number() OVER () AS column_position, column_type,
        (SELECT count(*) FROM bank_statement) AS total_rows
    FROM (DESCRIBE bank_statement)
    UNION ALL
    SELECT 'general_ledger' AS dataset, column_name, row_number() OVER () AS column_position, column_type,
        (SELECT count(*) FROM general_ledger) AS total_rows
    FROM (DESCRIBE general_ledger)
    UNION ALL
    SELECT 'cash_statement' AS dataset, column_name, row_number() OVER () AS column_position, column_type,
        (SELECT count(*) FROM cash_statement) AS total_rows
    FROM (DESCRIBE cash_statement)
    UNION ALL
    SELECT 'cash_book' AS dataset, column_name, row_number() OVER () AS column_position, column_type,
        (SELECT count(*) FROM cash_book) AS total_rows
    FROM (DESCRIBE cash_book)
), filled AS (
    SELECT 'bank_statement' AS dataset, name AS column_name, value AS filled
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM bank_statement) ON COLUMNS(*))
    UNION ALL
    SELECT 'general_ledger' AS dataset, name AS column_name, value AS filled
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM general_ledger) ON COLUMNS(*))
    UNION ALL
    SELECT 'cash_statement' AS dataset, name AS column_name, value AS filled
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM cash_statement) ON COLUMNS(*))
    UNION ALL
    SELECT 'cash_book' AS dataset, name AS column_name, value AS filled
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM cash_book) ON COLUMNS(*))
)
SELECT dataset, column_name, column_position,
    CASE column_type WHEN 'VARCHAR' THEN 'string' ELSE lower(split_part(column_type, ' ', 1)) END AS data_type,
    total_rows, count(*) OVER (PARTITION BY dataset) AS column_count, total_rows - filled.filled AS null_count,
    coalesce(100 * null_count / nullif(total_rows, 0), 0) AS null_percentage
FROM layouts JOIN filled USING (dataset, column_name)
