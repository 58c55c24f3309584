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
SELECT '9100000001354435' AS credit_card_no, CAST(2018 AS INTEGER) AS "year", CAST(3 AS INTEGER) AS "month",
       CAST(coalesce(sum(CAST(transaction_value AS DECIMAL(18,2))), 0) AS DECIMAL(18,2)) AS bill_total
FROM loaded WHERE credit_card_no = '9100000001354435' AND "month" = 3 AND "year" = 2018
