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
SELECT transaction_id, credit_card_no, transaction_type, transaction_value, "day", "month", "year"
FROM loaded
WHERE cust_ssn = 100000001
  AND "year" * 10000 + "month" * 100 + "day" BETWEEN 20180215 AND 20180431
  AND EXISTS (SELECT 1 FROM card_customer_feed WHERE ssn = 100000001)
ORDER BY "year" DESC, "month" DESC, "day" DESC
