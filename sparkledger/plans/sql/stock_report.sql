WITH d AS (SELECT DISTINCT * FROM price_daily)
SELECT ticker, arg_max(trade_date, (high, trade_date)) FILTER (WHERE high IS NOT NULL) AS peak_high_date, avg("close") AS mean_close,
       min(volume) AS min_volume, max(volume) AS max_volume, count(*) FILTER (WHERE "close" < 70) AS days_close_below,
       count(*) FILTER (WHERE high > 80) / count(*) AS share_high_above
FROM d GROUP BY ticker
