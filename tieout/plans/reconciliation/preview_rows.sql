WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
), pairs AS (
    SELECT transaction_id, gl_transaction_id, reference_number, amount, net_amount,
        coalesce(abs(abs(b.amount) - abs(g.net_amount)) > 0.01 OR b.currency <> g.currency
            OR b.description <> g.description OR b.transaction_date <> g.posting_date, false) AS discrepant
    FROM bank_statement b JOIN ledger g USING (reference_number)
), open_lines AS (
    SELECT * FROM bank_statement ANTI JOIN ledger USING (reference_number)
), open_postings AS (
    SELECT * FROM ledger ANTI JOIN bank_statement USING (reference_number)
), entries AS (
    SELECT 'source1' AS list_name, * FROM bank_statement
    UNION ALL BY NAME SELECT 'source2' AS list_name, * FROM ledger
    UNION ALL BY NAME SELECT 'missing_in_source1' AS list_name, * FROM open_postings
    UNION ALL BY NAME SELECT 'missing_in_source2' AS list_name, * FROM open_lines
    UNION ALL BY NAME SELECT 'discrepancies' AS list_name, * FROM pairs WHERE discrepant
)
SELECT list_name,
    row_number() OVER (
        PARTITION BY list_name ORDER BY transaction_id, gl_transaction_id, reference_number, amount, net_amount
    ) AS place,
    transaction_id, gl_transaction_id, reference_number, amount, net_amount
FROM entries
QUALIFY place <= 100
