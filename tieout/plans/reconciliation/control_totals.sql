WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), open_lines AS (
    SELECT * FROM bank_statement ANTI JOIN ledger USING (reference_number)
), open_postings AS (
    SELECT * FROM ledger ANTI JOIN bank_statement USING (reference_number)
), amounts AS (
    SELECT transaction_date AS day, currency, abs(amount) AS magnitude, 'line' AS kind FROM bank_statement
    UNION ALL SELECT transaction_date, currency, abs(amount), 'open line' FROM open_lines
    UNION ALL SELECT posting_date, currency, abs(net_amount), 'posting' FROM ledger
    UNION ALL SELECT posting_date, currency, abs(net_amount), 'open posting' FROM open_postings
), months AS (
    SELECT strftime(day, '%Y-%m') AS business_month, currency,
        coalesce(sum(magnitude) FILTER (kind = 'line'), 0) AS bank_total,
        coalesce(sum(magnitude) FILTER (kind = 'open line'), 0) AS bank_open,
        coalesce(sum(magnitude) FILTER (kind = 'posting'), 0) AS ledger_total,
        coalesce(sum(magnitude) FILTER (kind = 'open posting'), 0) AS ledger_open,
        (bank_total - bank_open) - (ledger_total - ledger_open) AS unexplained
    FROM amounts
    GROUP BY business_month, currency
)
SELECT *, sum(unexplained) OVER (PARTITION BY currency ORDER BY business_month NULLS LAST) AS unexplained_to_date
FROM months
