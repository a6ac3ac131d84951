WITH lines AS (
    FROM account_statement QUALIFY row_number() OVER (PARTITION BY account_no, line_no ORDER BY record_no DESC) = 1
), open AS (
    SELECT DISTINCT account_no, posting_no, posting_date, debit_amount::DECIMAL(19, 2) - credit_amount AS net
    FROM account_ledger ANTI JOIN lines USING (account_no, reference_number)
), queued AS (
    SELECT *, row_number() OVER (PARTITION BY account_no, net ORDER BY posting_date, posting_no) AS turn
    FROM open WHERE posting_date IS NOT NULL
)
SELECT d.account_no, d.posting_no AS debit_posting_no, c.posting_no AS credit_posting_no, d.net AS magnitude,
    d.posting_date AS debit_date, c.posting_date AS credit_date, abs(d.posting_date - c.posting_date)::INT AS days_apart
FROM queued d JOIN queued c ON d.account_no = c.account_no AND d.net = -c.net AND d.turn = c.turn
WHERE d.net > 0
