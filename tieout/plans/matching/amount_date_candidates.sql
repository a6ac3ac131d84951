WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), open_lines AS (
    SELECT * FROM bank_statement ANTI JOIN ledger USING (reference_number)
), open_postings AS (
    SELECT * FROM ledger ANTI JOIN bank_statement USING (reference_number)
), lines AS (
    SELECT *, row_number() OVER () AS line_no FROM open_lines
)
SELECT transaction_id, b.reference_number, transaction_date, amount, count(*) OVER (PARTITION BY line_no) AS candidates,
    gl_transaction_id, abs(abs(amount) - abs(net_amount)) AS amount_gap, posting_date - transaction_date AS days_late
FROM lines b JOIN open_postings g
    ON b.currency = g.currency AND abs(net_amount) BETWEEN abs(amount) - 0.01 AND abs(amount)::DECIMAL(19, 2) + 0.01
    AND posting_date BETWEEN transaction_date AND transaction_date + 3
QUALIFY row_number() OVER (PARTITION BY line_no ORDER BY amount_gap, days_late, gl_transaction_id) = 1
