SELECT *, debit_amount::DECIMAL(19, 2) - credit_amount AS net_amount
FROM (SELECT * FROM general_ledger UNION ALL BY NAME SELECT * FROM manual_entries)
