WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), pairs AS (
    SELECT
        coalesce(abs(abs(b.amount) - abs(g.net_amount)) > 0.01 OR b.currency <> g.currency
            OR b.description <> g.description OR b.transaction_date <> g.posting_date, false) AS discrepant
    FROM bank_statement b JOIN ledger g USING (reference_number)
), open_lines AS (
    SELECT * FROM bank_statement ANTI JOIN ledger USING (reference_number)
), open_postings AS (
    SELECT * FROM ledger ANTI JOIN bank_statement USING (reference_number)
), counts AS (
    SELECT
        (SELECT count(*) FROM bank_statement) AS total_records_source1,
        (SELECT count(*) FROM ledger) AS total_records_source2,
        (SELECT count(*) FROM pairs) AS matched_records,
        (SELECT count(*) FROM open_postings) AS missing_in_source1,
        (SELECT count(*) FROM open_lines) AS missing_in_source2,
        (SELECT count(*) FROM pairs WHERE discrepant) AS discrepancies
), summary AS (
    SELECT *, coalesce(matched_records / nullif(total_records_source1 + missing_in_source1, 0), 0) AS match_rate
    FROM counts
)
SELECT * FROM summary
