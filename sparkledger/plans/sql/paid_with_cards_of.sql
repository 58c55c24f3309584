WITH d AS (SELECT DISTINCT * FROM card_txn_feed),
loaded AS (
    SELECT *, printf('%04d%02d%02d', "year", "month", "day") AS timeid FROM d
    WHERE "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), held AS (
    SELECT ssn, credit_card_no FROM card_customer_feed
    QUALIFY row_number() OVER (PARTITION BY ssn ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC NULLS LAST, last_updated DESC) = 1
)
SELECT transaction_id, credit_card_no, cust_ssn, timeid, transaction_value,
       coalesce(cust_ssn IN (100000001, 100000002, 999999999), false) AS own
FROM loaded
WHERE credit_card_no IN (SELECT credit_card_no FROM held WHERE ssn IN (100000001, 100000002, 999999999))
