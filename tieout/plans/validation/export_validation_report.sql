WITH counts AS (
    SELECT 'bank_statement' AS dataset, count(*) AS total_rows,
        count(*) - count(transaction_id) AS not_null_transaction_id,
        count(*) - count(amount) AS not_null_amount,
        count(*) FILTER (amount NOT BETWEEN -10000 AND 50000) AS range_amount
    FROM bank_statement
    UNION ALL BY NAME
    SELECT 'general_ledger' AS dataset, count(*) AS total_rows,
        count(*) - count(gl_transaction_id) AS not_null_gl_transaction_id,
        count(*) - count(debit_amount) AS not_null_debit_amount,
        count(*) - count(credit_amount) AS not_null_credit_amount
    FROM general_ledger
    UNION ALL BY NAME
    SELECT 'cash_statement' AS dataset, count(*) AS total_rows,
        count(*) - count(transaction_id) AS not_null_transaction_id,
        count(*) - count(amount) AS not_null_amount,
        count(*) - count(entry_date) AS not_null_entry_date,
        count(*) FILTER (amount NOT BETWEEN -50000 AND 50000) AS range_amount
    FROM cash_statement
    UNION ALL BY NAME
    SELECT 'cash_book' AS dataset, count(*) AS total_rows,
        count(*) - count(reference) AS not_null_reference,
        count(*) - count(amount) AS not_null_amount,
        count(*) - count(account) AS not_null_account
    FROM cash_book
), results AS (
    UNPIVOT counts ON COLUMNS(* EXCLUDE (dataset, total_rows)) INTO NAME rule_name VALUE violations
)
SELECT dataset, total_rows, count(*) AS rules_applied, count(*) FILTER (violations = 0) AS rules_passed,
    count(*) FILTER (violations > 0) AS rules_failed, sum(violations)::BIGINT AS total_violations,
    100 * rules_passed / rules_applied AS validation_score,
    CASE WHEN validation_score >= 90 THEN 'green' WHEN validation_score >= 70 THEN 'orange' ELSE 'red' END AS band,
    validation_score >= 95 AS gate_passed
FROM results
GROUP BY dataset, total_rows
