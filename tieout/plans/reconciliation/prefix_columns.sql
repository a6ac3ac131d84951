SELECT transaction_id AS bank_transaction_id, transaction_date AS bank_transaction_date,
    description AS bank_description, amount AS bank_amount, balance AS bank_balance, reference_number,
    transaction_type AS bank_transaction_type, channel AS bank_channel, currency AS bank_currency,
    received_at AS bank_received_at
FROM bank_statement
