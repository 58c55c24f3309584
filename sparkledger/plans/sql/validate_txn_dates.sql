WITH d AS (SELECT DISTINCT * FROM card_txn_feed), r AS (
    SELECT transaction_id, "year", "month", "day",
           list_filter([CASE WHEN "year" IS NULL OR "year" NOT BETWEEN 1000 AND 9999 THEN 'year' END,
                        CASE WHEN "month" IS NULL OR "month" NOT BETWEEN 1 AND 12 THEN 'month' END,
                        CASE WHEN "day" IS NULL OR "day" NOT BETWEEN 1 AND 31 THEN 'day' END], lambda x: x IS NOT NULL) AS failed_rules
    FROM d
)
SELECT * FROM r WHERE len(failed_rules) > 0
