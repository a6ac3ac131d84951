WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), lines AS (
    SELECT reference_number, transaction_id, transaction_date, abs(amount) AS bank_magnitude,
        row_number() OVER (PARTITION BY reference_number ORDER BY transaction_date, abs(amount), transaction_id) AS k
    FROM bank_statement
), postings AS (
    SELECT reference_number, gl_transaction_id, posting_date, abs(net_amount) AS ledger_magnitude,
        row_number() OVER (PARTITION BY reference_number ORDER BY posting_date, abs(net_amount), gl_transaction_id) AS k
    FROM ledger
)
SELECT CASE WHEN lines.k IS NULL THEN 'missing_in_source1' WHEN postings.k IS NULL THEN 'missing_in_source2'
        ELSE 'matched' END AS status,
    reference_number, transaction_id, transaction_date, bank_magnitude,
    gl_transaction_id, posting_date, ledger_magnitude
FROM lines FULL JOIN postings USING (reference_number, k)
