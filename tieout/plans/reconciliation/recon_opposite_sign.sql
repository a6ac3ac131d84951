WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
)
SELECT reference_number, transaction_id, gl_transaction_id, amount, net_amount, amount + net_amount AS residual,
    coalesce(abs(residual) > 0.01, false) AS amount_differs,
    coalesce(b.currency <> g.currency, false) AS currency_differs,
    coalesce(b.description <> g.description, false) AS description_differs
FROM bank_statement b JOIN ledger g USING (reference_number)
WHERE amount_differs OR currency_differs OR description_differs
