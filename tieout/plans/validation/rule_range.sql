WITH counts AS (
    SELECT 'range_amount' AS rule_name, count(*) FILTER (amount NOT BETWEEN -10000 AND 50000) AS violations
    FROM bank_statement
    UNION ALL
    SELECT 'range_balance', count(*) FILTER (balance < 0) FROM bank_statement
)
SELECT *, violations = 0 AS passed FROM counts
