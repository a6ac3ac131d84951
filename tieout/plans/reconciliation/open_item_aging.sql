WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), open_lines AS (
    SELECT * FROM bank_statement ANTI JOIN ledger USING (reference_number)
), open_postings AS (
    SELECT * FROM ledger ANTI JOIN bank_statement USING (reference_number)
), items AS (
    SELECT 'bank_statement' AS dataset, currency, transaction_date AS day, abs(amount) AS magnitude FROM open_lines
    UNION ALL SELECT 'general_ledger', currency, posting_date, abs(net_amount) FROM open_postings
)
SELECT dataset, currency,
    CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30'
        WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE 'over_90' END AS age_band,
    count(*) AS open_items, coalesce(sum(magnitude), 0) AS open_total, min(day) AS oldest_date
FROM (SELECT *, DATE '2025-06-30' - day AS age FROM items)
GROUP BY ALL
