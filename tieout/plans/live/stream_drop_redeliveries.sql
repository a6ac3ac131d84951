SELECT DISTINCT * EXCLUDE (received_at) FROM bank_statement
