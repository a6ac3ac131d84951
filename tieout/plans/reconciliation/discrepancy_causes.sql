WITH pairs AS (
    SELECT reference_number, transaction_id, gl_transaction_id, transaction_date, posting_date,
        abs(amount)::DECIMAL(24, 2) AS charged, abs(debit_amount::DECIMAL(24, 2) - credit_amount) AS booked,
        [b.currency, b.description] AS bank_texts, [g.currency, g.description] AS ledger_texts
    FROM bank_statement b JOIN general_ledger g USING (reference_number)
), texts AS (
    SELECT *, lower(translate(one, E' \t\r\n', '')) AS a, lower(translate(other, E' \t\r\n', '')) AS b
    FROM (
        SELECT *, unnest(['currency', 'description']) AS name, unnest(bank_texts) AS one, unnest(ledger_texts) AS other
        FROM pairs
    )
    WHERE one <> other
)
SELECT reference_number, transaction_id, gl_transaction_id, 'amount' AS comparison,
    CASE WHEN 0 IN (charged, booked) THEN 'zero_on_one_side'
        WHEN charged IN (10 * booked, 100 * booked, 1000 * booked) THEN 'shifted_point'
        WHEN booked IN (10 * charged, 100 * charged, 1000 * charged) THEN 'shifted_point'
        WHEN abs(charged - booked) <= 10 THEN 'small_gap' ELSE 'other_value' END AS cause
FROM pairs
WHERE abs(charged - booked) > 0.01
UNION ALL
SELECT reference_number, transaction_id, gl_transaction_id, name,
    CASE WHEN a = b THEN 'case_or_spacing' WHEN a ^@ b OR b ^@ a THEN 'cut_off' ELSE 'other_value' END
FROM texts
UNION ALL
SELECT reference_number, transaction_id, gl_transaction_id, 'date',
    if(posting_date > transaction_date, 'posted_later', 'posted_earlier')
FROM pairs
WHERE posting_date <> transaction_date
