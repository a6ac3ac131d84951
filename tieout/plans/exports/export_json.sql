SELECT * FROM general_ledger
