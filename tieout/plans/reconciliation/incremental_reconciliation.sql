WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), lines AS (
    SELECT reference_number, count(*) AS n, sum(amount) AS total, strftime(min(received_at), '%Y-%m') AS since
    FROM bank_statement GROUP BY ALL
), postings AS (
    SELECT reference_number, count(*) AS n, sum(net_amount) AS total, strftime(min(received_at), '%Y-%m') AS since
    FROM ledger GROUP BY ALL
)
SELECT reference_number, coalesce(b.n, 0) AS bank_rows, coalesce(g.n, 0) AS ledger_rows,
    coalesce(b.total, 0) AS bank_total, coalesce(g.total, 0) AS ledger_total,
    CASE WHEN b.n IS NULL THEN 'missing_in_source1' WHEN g.n IS NULL THEN 'missing_in_source2'
        ELSE 'matched' END AS status,
    least(b.since, g.since) AS first_month,
    CASE WHEN status = 'matched' THEN greatest(b.since, g.since) END AS matched_month
FROM lines b FULL JOIN postings g USING (reference_number)
WHERE reference_number IS NOT NULL
