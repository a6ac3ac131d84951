WITH windowed AS (
    SELECT received_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, channel,
        reference_number IN (SELECT reference_number FROM general_ledger) AS is_matched
    FROM bank_statement
)
SELECT window_start, channel, count(*) AS bank_rows, count(*) FILTER (is_matched) AS matched_rows,
    matched_rows / bank_rows AS matched_share, matched_share < 0.9 AS alert
FROM windowed
GROUP BY window_start, channel
