SELECT CASE WHEN b.received_at IS NULL THEN 'missing_in_source1' WHEN g.received_at IS NULL THEN 'missing_in_source2'
        ELSE 'matched' END AS status,
    coalesce(b.reference_number, g.reference_number) AS reference_number, transaction_id, gl_transaction_id,
    b.received_at AS bank_received_at, g.received_at AS ledger_received_at
FROM bank_statement b FULL JOIN general_ledger g
    ON b.reference_number = g.reference_number
    AND g.received_at BETWEEN b.received_at - INTERVAL 168 HOURS AND b.received_at + INTERVAL 168 HOURS
