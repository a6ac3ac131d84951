WITH lines AS (
    SELECT *, row_number() OVER () AS line_no FROM bank_statement
), nearest AS (
    SELECT channel, posting_date - transaction_date AS lag_days
    FROM lines JOIN general_ledger USING (reference_number)
    WHERE lag_days IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY abs(lag_days), lag_days DESC) = 1
)
SELECT *, sum(bank_rows) OVER (PARTITION BY channel ORDER BY lag_days)
    / sum(bank_rows) OVER (PARTITION BY channel) AS cumulative_share
FROM (SELECT channel, lag_days, count(*) AS bank_rows FROM nearest GROUP BY ALL)
