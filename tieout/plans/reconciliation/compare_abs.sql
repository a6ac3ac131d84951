WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
)
SELECT reference_number, transaction_id, gl_transaction_id, amount, net_amount
FROM bank_statement JOIN ledger USING (reference_number)
WHERE abs(amount) <> abs(net_amount)
