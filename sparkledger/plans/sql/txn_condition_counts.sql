SELECT count(*) AS total_rows,
       count(*) FILTER (WHERE transaction_value IS NULL) AS null_value_rows,
       count(*) FILTER (WHERE transaction_value < 0) AS negative_value_rows,
       count(*) FILTER (WHERE "year" IS NULL OR "month" IS NULL OR "day" IS NULL) AS null_date_rows,
       count(*) FILTER (WHERE "day" IS NOT NULL AND ("day" < 1 OR "day" > 31 OR ("month" = 2 AND "day" > 29))) AS bad_day_rows,
       count(*) FILTER (WHERE credit_card_no LIKE '%-%') AS dashed_card_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM card_txn_feed)) AS repeated_rows
FROM card_txn_feed
