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
SELECT transaction_type, avg(transaction_value) AS mean_value, median(transaction_value) AS median_value,
       stddev_pop(transaction_value) AS std_pop, min(transaction_value) AS min_value, max(transaction_value) AS max_value
FROM loaded WHERE transaction_value IS NOT NULL GROUP BY transaction_type
