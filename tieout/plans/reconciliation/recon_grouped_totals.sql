WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), lines AS (
    SELECT reference_number, count(*) AS n, sum(abs(amount)) AS bank_total FROM bank_statement GROUP BY ALL
), postings AS (
    SELECT reference_number, count(*) AS n, sum(abs(net_amount)) AS ledger_total FROM ledger GROUP BY ALL
)
SELECT reference_number, coalesce(lines.n, 0) AS bank_rows, coalesce(postings.n, 0) AS ledger_rows,
    bank_total, ledger_total,
    CASE WHEN bank_rows = 0 THEN 'missing_in_source1' WHEN ledger_rows = 0 THEN 'missing_in_source2'
        WHEN bank_total IS NULL OR ledger_total IS NULL THEN 'unknown'
        WHEN abs(bank_total - ledger_total) > 0.01 THEN 'out_of_balance' ELSE 'balanced' END AS status
FROM lines FULL JOIN postings USING (reference_number)
WHERE reference_number IS NOT NULL
