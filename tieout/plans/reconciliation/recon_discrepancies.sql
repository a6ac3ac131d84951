WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
)
SELECT reference_number, transaction_id, gl_transaction_id,
    if(abs(abs(amount) - abs(net_amount)) > 0.01, ['amount'], [])
        || if(b.currency <> g.currency, ['currency'], [])
        || if(b.description <> g.description, ['description'], [])
        || if(transaction_date <> posting_date, ['date'], []) AS failed_comparisons,
    abs(net_amount) - abs(amount) AS amount_gap,
    posting_date - transaction_date AS days_late
FROM bank_statement b JOIN ledger g USING (reference_number)
WHERE len(failed_comparisons) > 0
