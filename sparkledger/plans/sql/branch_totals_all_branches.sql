WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), t AS (
    SELECT branch_code, count(*) AS txn_count, CAST(sum(CAST(transaction_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_value
    FROM loaded GROUP BY branch_code
)
SELECT b.branch_code, t.txn_count, t.total_value
FROM (SELECT DISTINCT branch_code FROM card_branch_feed) b LEFT JOIN t ON b.branch_code = t.branch_code
