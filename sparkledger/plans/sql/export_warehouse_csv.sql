WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
)
SELECT 'customer' AS table_name, (SELECT count(DISTINCT ssn) FROM card_customer_feed) AS rows_written
UNION ALL SELECT 'branch', (SELECT count(DISTINCT branch_code) FROM card_branch_feed)
UNION ALL SELECT 'transaction', (SELECT count(*) FROM loaded)
