WITH numbers AS (
    SELECT DISTINCT substr(transaction_id, 4)::BIGINT AS number
    FROM bank_statement
    WHERE regexp_full_match(transaction_id, 'TXN[0-9]{1,18}')
)
SELECT lag(number) OVER (ORDER BY number) + 1 AS first_missing, number - 1 AS last_missing,
    last_missing - first_missing + 1 AS missing
FROM numbers
QUALIFY missing > 0
