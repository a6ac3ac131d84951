WITH debits AS (
    SELECT DISTINCT transaction_id, transaction_date, description, amount, currency
    FROM bank_statement WHERE transaction_type = 'DEBIT'
)
SELECT *, lag(transaction_id) OVER payments AS previous_id,
    transaction_date - lag(transaction_date) OVER payments AS days_apart
FROM debits
WHERE COLUMNS(*) IS NOT NULL
WINDOW payments AS (PARTITION BY description, amount, currency ORDER BY transaction_date, transaction_id)
QUALIFY previous_id <> transaction_id AND days_apart <= 3
