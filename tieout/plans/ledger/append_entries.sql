SELECT 'GL' || substr(transaction_id, 4) AS gl_transaction_id, transaction_date AS posting_date,
    if(transaction_type = 'DEBIT', abs(amount), 0) AS debit_amount,
    if(transaction_type = 'CREDIT', abs(amount), 0) AS credit_amount,
    description, reference_number, currency, 'BANK_STMT_' || strftime(transaction_date, '%Y-%m') AS source_document
FROM bank_statement
UNION ALL BY NAME
SELECT * EXCLUDE (entry_no, account_code, account_name, received_at) FROM manual_entries
