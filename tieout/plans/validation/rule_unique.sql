WITH counts AS (
    SELECT 'unique_transaction_id' AS rule_name, count(*) - count(DISTINCT [transaction_id]) AS violations
    FROM bank_statement
    UNION ALL
    SELECT 'unique_reference_number', count(*) - count(DISTINCT [reference_number])
    FROM bank_statement
)
SELECT *, violations = 0 AS passed FROM counts
