SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                 THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
FROM card_txn_feed
