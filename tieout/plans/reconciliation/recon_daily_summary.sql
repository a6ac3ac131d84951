WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), pairs AS (
    SELECT transaction_date,
        coalesce(abs(abs(b.amount) - abs(g.net_amount)) > 0.01 OR b.currency <> g.currency
            OR b.description <> g.description OR b.transaction_date <> g.posting_date, false) AS discrepant
    FROM bank_statement b JOIN ledger g USING (reference_number)
), open_lines AS (
    SELECT * FROM bank_statement ANTI JOIN ledger USING (reference_number)
), open_postings AS (
    SELECT * FROM ledger ANTI JOIN bank_statement USING (reference_number)
), facts AS (
    SELECT transaction_date AS business_date, 'line' AS kind FROM bank_statement
    UNION ALL SELECT posting_date, 'posting' FROM ledger
    UNION ALL SELECT transaction_date, if(discrepant, 'discrepant pair', 'agreeing pair') FROM pairs
    UNION ALL SELECT transaction_date, 'open line' FROM open_lines
    UNION ALL SELECT posting_date, 'open posting' FROM open_postings
)
SELECT business_date,
    count(*) FILTER (kind = 'line') AS total_records_source1,
    count(*) FILTER (kind = 'posting') AS total_records_source2,
    count(*) FILTER (kind IN ('agreeing pair', 'discrepant pair')) AS matched_records,
    count(*) FILTER (kind = 'open posting') AS missing_in_source1,
    count(*) FILTER (kind = 'open line') AS missing_in_source2,
    count(*) FILTER (kind = 'discrepant pair') AS discrepancies,
    coalesce(matched_records / nullif(total_records_source1 + missing_in_source1, 0), 0) AS match_rate,
    match_rate >= 0.9 AS gate_passed
FROM facts
GROUP BY business_date
