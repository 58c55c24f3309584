WITH d AS (SELECT DISTINCT * FROM card_txn_feed WHERE "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL)
SELECT branch_code, "year", "month", "day", count(*) AS txn_count,
       CAST(coalesce(sum(CAST(transaction_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS total_value
FROM d GROUP BY branch_code, "year", "month", "day"
