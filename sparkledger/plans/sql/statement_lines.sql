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
SELECT transaction_id,
       'Transaction ID: ' || transaction_id || ', Card No: ' || coalesce(credit_card_no, 'None') ||
       ', Type: ' || coalesce(transaction_type, 'None') || ', Amount: $' ||
       coalesce(CAST(CAST(transaction_value AS DECIMAL(18,2)) AS VARCHAR), 'n/a') ||
       ', Date: ' || printf('%02d/%02d/%04d', "month", "day", "year") AS line
FROM loaded
