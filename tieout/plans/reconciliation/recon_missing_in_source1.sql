WITH ledger AS (
    SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount FROM general_ledger
)
SELECT * FROM ledger ANTI JOIN bank_statement USING (reference_number)
