SELECT * EXCLUDE (received_at) FROM bank_statement
