WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), lines AS (
    SELECT *, row_number() OVER () AS line_no FROM bank_statement
), pairs AS (
    SELECT line_no,
        coalesce(abs(abs(b.amount) - abs(g.net_amount)) > 0.01 OR b.currency <> g.currency
            OR b.description <> g.description OR b.transaction_date <> g.posting_date, false) AS discrepant
    FROM lines b JOIN ledger g USING (reference_number)
)
SELECT transaction_id, reference_number, received_at, count(discrepant) AS ledger_rows,
    count(*) FILTER (discrepant) AS discrepant_pairs,
    CASE WHEN ledger_rows = 0 THEN 'missing' WHEN discrepant_pairs > 0 THEN 'discrepant' ELSE 'agreed' END AS status
FROM lines LEFT JOIN pairs USING (line_no)
GROUP BY line_no, transaction_id, reference_number, received_at
