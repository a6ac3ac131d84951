WITH amounts AS (
    SELECT channel, transaction_type, list(amount ORDER BY amount) FILTER (is_past) AS past,
        coalesce(list(amount) FILTER (NOT is_past), []) AS recent
    FROM (SELECT *, received_at < TIMESTAMPTZ '2025-06-01 00:00:00+00' AS is_past FROM bank_statement)
    WHERE amount IS NOT NULL
    GROUP BY ALL
), bounds AS (
    SELECT channel, transaction_type, len(past) AS train_rows, past[(train_rows + 99) // 100] AS min_value,
        past[(99 * train_rows + 99) // 100] AS max_value, recent
    FROM amounts
    WHERE len(past) > 0
)
SELECT * EXCLUDE (recent), len(recent) AS test_rows,
    len([amount FOR amount IN recent IF amount NOT BETWEEN min_value AND max_value]) AS test_violations
FROM bounds
