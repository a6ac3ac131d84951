WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), pairs AS (
    SELECT account_code, g.currency, abs(abs(amount) - abs(net_amount)) AS gap,
        coalesce(abs(abs(b.amount) - abs(g.net_amount)) > 0.01 OR b.currency <> g.currency
            OR b.description <> g.description OR b.transaction_date <> g.posting_date, false) AS discrepant
    FROM bank_statement b JOIN ledger g USING (reference_number)
), open_postings AS (
    SELECT * FROM ledger ANTI JOIN bank_statement USING (reference_number)
), facts AS (
    SELECT account_code, currency, 'posting' AS kind FROM ledger
    UNION ALL BY NAME SELECT account_code, currency, 'open' AS kind, net_amount FROM open_postings
    UNION ALL BY NAME SELECT *, 'pair' AS kind FROM pairs
)
SELECT account_code, currency, count(*) FILTER (kind = 'posting') AS ledger_rows,
    count(*) FILTER (kind = 'open') AS unpaired_rows, coalesce(sum(net_amount), 0) AS unpaired_net,
    count(*) FILTER (kind = 'pair') AS matched_records, count(*) FILTER (discrepant) AS discrepancies,
    max(gap) AS largest_gap
FROM facts
GROUP BY ALL
