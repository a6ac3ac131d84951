WITH lines_once AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM bank_statement
), postings_once AS (
    SELECT DISTINCT * EXCLUDE (received_at) FROM general_ledger
), lines AS (
    SELECT * FROM lines_once WHERE transaction_id IS NOT NULL AND amount BETWEEN -10000 AND 50000
), ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM postings_once
    WHERE gl_transaction_id IS NOT NULL AND debit_amount IS NOT NULL AND credit_amount IS NOT NULL
), pairs AS (
    SELECT
        coalesce(abs(abs(b.amount) - abs(g.net_amount)) > 0.01 OR b.currency <> g.currency
            OR b.description <> g.description OR b.transaction_date <> g.posting_date, false) AS discrepant
    FROM lines b JOIN ledger g USING (reference_number)
), open_lines AS (
    SELECT * FROM lines ANTI JOIN ledger USING (reference_number)
), open_postings AS (
    SELECT * FROM ledger ANTI JOIN lines USING (reference_number)
), counts AS (
    SELECT
        (SELECT count(*) FROM lines) AS total_records_source1,
        (SELECT count(*) FROM ledger) AS total_records_source2,
        (SELECT count(*) FROM pairs) AS matched_records,
        (SELECT count(*) FROM open_postings) AS missing_in_source1,
        (SELECT count(*) FROM open_lines) AS missing_in_source2,
        (SELECT count(*) FROM pairs WHERE discrepant) AS discrepancies
), summary AS (
    SELECT *, coalesce(matched_records / nullif(total_records_source1 + missing_in_source1, 0), 0) AS match_rate
    FROM counts
)
SELECT
    (SELECT count(*) FROM bank_statement) - (SELECT count(*) FROM lines_once) AS bank_repeats,
    (SELECT count(*) FROM general_ledger) - (SELECT count(*) FROM postings_once) AS ledger_repeats,
    (SELECT count(*) FROM lines_once) - total_records_source1 AS bank_rejected,
    (SELECT count(*) FROM postings_once) - total_records_source2 AS ledger_rejected,
    *, match_rate >= 0.9 AS gate_passed
FROM summary
