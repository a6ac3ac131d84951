WITH counts AS (
    SELECT 'debit_is_negative' AS rule_name, count(*) FILTER (transaction_type = 'DEBIT' AND amount > 0) AS violations
    FROM bank_statement
    UNION ALL
    SELECT 'credit_is_positive', count(*) FILTER (transaction_type = 'CREDIT' AND amount < 0)
    FROM bank_statement
)
SELECT *, violations = 0 AS passed FROM counts
