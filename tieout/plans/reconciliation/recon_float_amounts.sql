WITH pairs AS (
    SELECT s.amount AS a, k.amount AS b FROM cash_statement s JOIN cash_book k USING (reference)
)
SELECT 'exact' AS comparison_name, count(*) AS matched_records, count(*) FILTER (a <> b) AS discrepancies FROM pairs
UNION ALL SELECT 'abs', count(*), count(*) FILTER (abs(a) <> abs(b)) FROM pairs
UNION ALL SELECT 'opposite', count(*), count(*) FILTER (a <> -b) FROM pairs
UNION ALL SELECT 'exact_tolerance', count(*), count(*) FILTER (abs(a - b) > 0.01) FROM pairs
UNION ALL SELECT 'abs_tolerance', count(*), count(*) FILTER (abs(abs(a) - abs(b)) > 0.01) FROM pairs
UNION ALL SELECT 'opposite_tolerance', count(*), count(*) FILTER (abs(a + b) > 0.01) FROM pairs
