WITH counts AS (
    SELECT 'custom_channel' AS rule_name, count(*) FILTER (channel <> upper(channel)) AS violations
    FROM bank_statement
    UNION ALL
    SELECT 'custom_currency', count(*) FILTER (currency <> upper(currency))
    FROM bank_statement
    UNION ALL
    SELECT 'custom_transaction_type', count(*) FILTER (transaction_type <> upper(transaction_type))
    FROM bank_statement
)
SELECT *, violations = 0 AS passed FROM counts
