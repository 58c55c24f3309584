WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), cards AS (SELECT DISTINCT credit_card_no FROM loaded),
months AS (SELECT CAST(m AS INTEGER) AS "month" FROM range(1, 13) t(m)),
sums AS (
    SELECT credit_card_no, "month", sum(CAST(transaction_value AS DECIMAL(18,2))) AS s
    FROM loaded WHERE "year" = 2018 GROUP BY credit_card_no, "month"
)
SELECT c.credit_card_no, CAST(2018 AS INTEGER) AS "year", m."month", CAST(coalesce(s.s, 0) AS DECIMAL(18,2)) AS bill_total
FROM cards c CROSS JOIN months m LEFT JOIN sums s ON s.credit_card_no = c.credit_card_no AND s."month" = m."month"
