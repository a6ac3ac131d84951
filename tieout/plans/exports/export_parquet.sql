SELECT * FROM bank_statement ANTI JOIN general_ledger USING (reference_number)
