WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), last20 AS (
    SELECT transaction_id, "year", "month", "day" FROM loaded
    ORDER BY "year" DESC, "month" DESC, "day" DESC, transaction_id DESC LIMIT 20
)
SELECT CAST(row_number() OVER (ORDER BY "year", "month", "day", transaction_id) AS INTEGER) AS position,
       transaction_id, "year", "month", "day"
FROM last20
