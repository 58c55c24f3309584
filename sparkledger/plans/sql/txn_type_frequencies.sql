WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), c AS (
    SELECT transaction_type, count(*) AS n FROM loaded WHERE transaction_type IS NOT NULL GROUP BY transaction_type
)
SELECT transaction_type, n, n / (SELECT sum(n) FROM c) AS share FROM c ORDER BY n DESC, transaction_type
