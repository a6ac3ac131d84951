WITH lines AS (
    FROM account_statement QUALIFY row_number() OVER (PARTITION BY account_no, line_no ORDER BY record_no DESC) = 1
), printed AS (
    SELECT *, lag(line_no) OVER account AS previous_line_no, lag(balance) OVER account AS previous_balance
    FROM lines WHERE balance IS NOT NULL
    WINDOW account AS (PARTITION BY account_no ORDER BY line_no)
)
SELECT p.account_no, p.line_no, p.transaction_date, p.balance, previous_line_no,
    previous_balance + coalesce(sum(l.amount), 0) AS expected_balance,
    p.balance - expected_balance AS difference,
    p.line_no - previous_line_no - count(*) AS missing_lines,
    count(*) - count(l.amount) AS blank_amounts
FROM printed p JOIN lines l ON l.account_no = p.account_no AND l.line_no > previous_line_no AND l.line_no <= p.line_no
GROUP BY p.account_no, p.line_no, p.transaction_date, p.balance, previous_line_no, previous_balance
HAVING difference <> 0
