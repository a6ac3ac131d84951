WITH lines_0 AS (
    SELECT row_number() OVER () AS row_no, transaction_id AS id, transaction_date AS day, reference_number, currency,
        abs(amount) AS magnitude
    FROM bank_statement
), postings_0 AS (
    SELECT row_number() OVER () AS row_no, gl_transaction_id AS id, posting_date AS day, reference_number, currency,
        abs(debit_amount::DECIMAL(19, 2) - credit_amount) AS magnitude
    FROM general_ledger
), pass_1 AS (
    SELECT 1 AS pass_no, b, g
    FROM (
        SELECT *, row_number() OVER (PARTITION BY reference_number, magnitude ORDER BY day, id, currency) AS k
        FROM lines_0
    ) b JOIN (
        SELECT *, row_number() OVER (PARTITION BY reference_number, magnitude ORDER BY day, id, currency) AS k
        FROM postings_0
    ) g ON b.reference_number = g.reference_number AND b.magnitude = g.magnitude AND b.k = g.k
), lines_1 AS (
    SELECT * FROM lines_0 WHERE row_no NOT IN (SELECT b.row_no FROM pass_1)
), postings_1 AS (
    SELECT * FROM postings_0 WHERE row_no NOT IN (SELECT g.row_no FROM pass_1)
), pass_2 AS (
    SELECT 2 AS pass_no, b, g
    FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, magnitude, day ORDER BY id, reference_number) AS k
        FROM lines_1
    ) b JOIN (
        SELECT *, row_number() OVER (PARTITION BY currency, magnitude, day ORDER BY id, reference_number) AS k
        FROM postings_1
    ) g ON b.currency = g.currency AND g.day = b.day + 0 AND b.magnitude = g.magnitude AND b.k = g.k
), lines_2 AS (
    SELECT * FROM lines_1 WHERE row_no NOT IN (SELECT b.row_no FROM pass_2)
), postings_2 AS (
    SELECT * FROM postings_1 WHERE row_no NOT IN (SELECT g.row_no FROM pass_2)
), pass_3 AS (
    SELECT 3 AS pass_no, b, g
    FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, magnitude, day ORDER BY id, reference_number) AS k
        FROM lines_2
    ) b JOIN (
        SELECT *, row_number() OVER (PARTITION BY currency, magnitude, day ORDER BY id, reference_number) AS k
        FROM postings_2
    ) g ON b.currency = g.currency AND g.day = b.day + 1 AND b.magnitude = g.magnitude AND b.k = g.k
), lines_3 AS (
    SELECT * FROM lines_2 WHERE row_no NOT IN (SELECT b.row_no FROM pass_3)
), postings_3 AS (
    SELECT * FROM postings_2 WHERE row_no NOT IN (SELECT g.row_no FROM pass_3)
), pass_4 AS (
    SELECT 4 AS pass_no, b, g
    FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, magnitude, day ORDER BY id, reference_number) AS k
        FROM lines_3
    ) b JOIN (
        SELECT *, row_number() OVER (PARTITION BY currency, magnitude, day ORDER BY id, reference_number) AS k
        FROM postings_3
    ) g ON b.currency = g.currency AND g.day = b.day + 2 AND b.magnitude = g.magnitude AND b.k = g.k
), lines_4 AS (
    SELECT * FROM lines_3 WHERE row_no NOT IN (SELECT b.row_no FROM pass_4)
), postings_4 AS (
    SELECT * FROM postings_3 WHERE row_no NOT IN (SELECT g.row_no FROM pass_4)
), pass_5 AS (
    SELECT 5 AS pass_no, b, g
    FROM (
        SELECT *, row_number() OVER (PARTITION BY currency, magnitude, day ORDER BY id, reference_number) AS k
        FROM lines_4
    ) b JOIN (
        SELECT *, row_number() OVER (PARTITION BY currency, magnitude, day ORDER BY id, reference_number) AS k
        FROM postings_4
    ) g ON b.currency = g.currency AND g.day = b.day + 3 AND b.magnitude = g.magnitude AND b.k = g.k
)
SELECT pass_no, b.id AS transaction_id, g.id AS gl_transaction_id, b.reference_number AS bank_reference,
    g.reference_number AS ledger_reference, b.magnitude AS magnitude
FROM (FROM pass_1 UNION ALL FROM pass_2 UNION ALL FROM pass_3 UNION ALL FROM pass_4 UNION ALL FROM pass_5)
