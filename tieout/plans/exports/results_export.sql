WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), pairs AS (
    SELECT amount, net_amount, concat(b.description, g.description) AS description,
        coalesce(abs(abs(b.amount) - abs(g.net_amount)) > 0.01 OR b.currency <> g.currency
            OR b.description <> g.description OR b.transaction_date <> g.posting_date, false) AS discrepant
    FROM bank_statement b JOIN ledger g USING (reference_number)
), open_lines AS (
    SELECT * FROM bank_statement ANTI JOIN ledger USING (reference_number)
), open_postings AS (
    SELECT * FROM ledger ANTI JOIN bank_statement USING (reference_number)
), exported AS (
    SELECT 'matched' AS name, amount, net_amount, description FROM pairs
    UNION ALL SELECT 'discrepancies', amount, net_amount, description FROM pairs WHERE discrepant
    UNION ALL SELECT 'missing_in_source1', NULL, net_amount, description FROM open_postings
    UNION ALL SELECT 'missing_in_source2', amount, NULL, description FROM open_lines
)
SELECT result_set, unnest(['parquet', 'csv', 'json']) AS file_format, count(name) AS record_count,
    coalesce(sum(amount), 0) AS amount_total, coalesce(sum(net_amount), 0) AS net_total,
    coalesce(sum(length(description)), 0)::BIGINT AS description_chars
FROM (SELECT unnest(['matched', 'discrepancies', 'missing_in_source1', 'missing_in_source2']) AS result_set)
LEFT JOIN exported ON name = result_set
GROUP BY result_set
