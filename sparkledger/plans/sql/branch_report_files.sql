WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL AND length(coalesce(credit_card_no, '')) <= 20 AND length(coalesce(transaction_type, '')) <= 50
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), types AS (
    SELECT branch_code, transaction_type, count(*) AS n, sum(transaction_value::DECIMAL(18, 2)) AS total FROM loaded GROUP BY ALL
), branches AS (
    SELECT branch_code, sum(n) AS n, sum(total) AS total FROM types GROUP BY ALL
), lines AS (
    SELECT branch_code, string_agg(t.transaction_type || ': $' || coalesce(t.total, 0)::DECIMAL(18, 2) || ', '
        || ((20000 * t.n + b.n) // (2 * b.n) / 100)::DECIMAL(18, 2) || '%' || chr(10), '' ORDER BY t.transaction_type) AS rest
    FROM types t JOIN branches b USING (branch_code) GROUP BY ALL
)
SELECT f.branch_code, 'Branch ' || f.branch_code || ': ' || coalesce(f.branch_name, 'None') || chr(10) || 'Transactions: ' || coalesce(b.n, 0)
    || ', total $' || coalesce(b.total, 0)::DECIMAL(18, 2) || chr(10) || coalesce(l.rest, '') AS report
FROM card_branch_feed f LEFT JOIN branches b USING (branch_code) LEFT JOIN lines l USING (branch_code)
