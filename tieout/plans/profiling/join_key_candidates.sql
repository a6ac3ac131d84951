WITH lines AS (
    SELECT name AS column_name, value, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM bank_statement) ON COLUMNS(*))
    GROUP BY ALL
), postings AS (
    SELECT name AS column_name, value, count(*) AS n
    FROM (UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM general_ledger) ON COLUMNS(*))
    GROUP BY ALL
), shared AS (
    SELECT column_name FROM (DESCRIBE bank_statement) INTERSECT SELECT column_name FROM (DESCRIBE general_ledger)
), counts AS (
    SELECT column_name, lines.n AS m, postings.n AS n FROM lines FULL JOIN postings USING (column_name, value)
)
SELECT column_name, count(m) AS bank_distinct, count(n) AS ledger_distinct, count(m * n) AS shared_values,
    coalesce(sum(m) FILTER (n > 0), 0)::BIGINT AS bank_rows_covered,
    coalesce(sum(n) FILTER (m > 0), 0)::BIGINT AS ledger_rows_covered,
    coalesce(sum(m * n), 0)::BIGINT AS pairs
FROM shared LEFT JOIN counts USING (column_name)
GROUP BY ALL
