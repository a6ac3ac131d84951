WITH line_texts AS (
    SELECT * EXCLUDE (transaction_date, amount, balance, received_at) FROM bank_statement
), line_amounts AS (
    SELECT amount, balance FROM bank_statement
), posting_texts AS (
    SELECT * EXCLUDE (posting_date, debit_amount, credit_amount, received_at) FROM general_ledger
), posting_amounts AS (
    SELECT debit_amount, credit_amount FROM general_ledger
), counts AS (
    SELECT 'bank_statement' AS dataset, 'not_empty' AS template_name, *
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*) = '', false)) FROM line_texts) ON *)
    UNION ALL
    SELECT 'bank_statement' AS dataset, 'no_outer_space' AS template_name, *
    FROM (UNPIVOT (SELECT count(nullif(regexp_matches(COLUMNS(*), '^ | $'), false)) FROM line_texts) ON *)
    UNION ALL
    SELECT 'bank_statement' AS dataset, 'small_positive' AS template_name, *
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*) NOT BETWEEN 0.01 AND 999.99, false)) FROM line_amounts) ON *)
    UNION ALL
    SELECT 'general_ledger' AS dataset, 'not_empty' AS template_name, *
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*) = '', false)) FROM posting_texts) ON *)
    UNION ALL
    SELECT 'general_ledger' AS dataset, 'no_outer_space' AS template_name, *
    FROM (UNPIVOT (SELECT count(nullif(regexp_matches(COLUMNS(*), '^ | $'), false)) FROM posting_texts) ON *)
    UNION ALL
    SELECT 'general_ledger' AS dataset, 'small_positive' AS template_name, *
    FROM (UNPIVOT (SELECT count(nullif(COLUMNS(*) NOT BETWEEN 0.01 AND 999.99, false)) FROM posting_amounts) ON *)
)
SELECT dataset, name AS target_column, template_name, value AS violations, value = 0 AS passed FROM counts
