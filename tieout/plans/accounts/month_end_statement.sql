WITH months AS (
    SELECT last_day(make_date(2025, month, 1)) AS month_end FROM range(1, 7) AS numbers(month)
), in_force AS (
    FROM account_statement QUALIFY row_number() OVER (PARTITION BY account_no, line_no ORDER BY record_no DESC) = 1
), lines AS (
    FROM in_force JOIN months ON transaction_date <= month_end
), postings AS (
    SELECT DISTINCT *, credit_amount::DECIMAL(19, 2) - debit_amount AS value
    FROM account_ledger JOIN months ON posting_date <= month_end
), facts AS (
    SELECT account_no, unnest((SELECT list(month_end) FROM months)) AS month_end
    FROM (SELECT account_no FROM account_statement UNION SELECT account_no FROM account_ledger)
    UNION ALL BY NAME
    SELECT account_no, month_end, line_no, balance FROM lines WHERE balance IS NOT NULL
    UNION ALL BY NAME
    SELECT account_no, month_end, value AS booked FROM postings
    UNION ALL BY NAME
    SELECT account_no, month_end, value AS in_transit, true AS outstanding
    FROM postings ANTI JOIN lines USING (account_no, month_end, reference_number)
    UNION ALL BY NAME
    SELECT account_no, month_end, amount AS unbooked, true AS outstanding
    FROM lines ANTI JOIN postings USING (account_no, month_end, reference_number)
)
SELECT account_no, month_end,
    arg_max(balance, line_no) AS bank_balance,
    coalesce(sum(booked), 0) AS book_balance,
    coalesce(sum(in_transit) FILTER (in_transit > 0), 0) AS deposits_in_transit,
    coalesce(sum(in_transit) FILTER (in_transit < 0), 0) AS outstanding_payments,
    coalesce(sum(unbooked), 0) AS unbooked_total,
    count(outstanding) AS outstanding_items,
    bank_balance + deposits_in_transit + outstanding_payments - book_balance - unbooked_total AS unexplained
FROM facts GROUP BY account_no, month_end
