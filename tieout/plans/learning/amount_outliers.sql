WITH centred AS (
    SELECT transaction_id, channel, transaction_type, currency, amount,
        quantile_disc(abs(amount), 0.5) OVER (PARTITION BY channel, transaction_type, currency) AS group_median,
        abs(abs(amount) - group_median) AS deviation
    FROM bank_statement
    WHERE amount IS NOT NULL
)
SELECT * EXCLUDE (deviation),
    quantile_disc(deviation, 0.5) OVER (PARTITION BY channel, transaction_type, currency) AS group_spread,
    deviation / group_spread AS outlier_score
FROM centred
QUALIFY group_spread > 0 AND deviation > 50 * group_spread::DECIMAL(30, 2)
