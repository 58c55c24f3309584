WITH d AS (SELECT DISTINCT * FROM price_daily), w AS (
    SELECT ticker, CAST(date_trunc('month', trade_date) AS DATE) AS "month", avg("close") AS avg_close, max(high) AS max_high,
           CAST(sum(volume) AS DOUBLE) AS total_volume
    FROM d GROUP BY ALL
)
SELECT ticker, "month", 'avg_close' AS series, avg_close AS value FROM w
UNION ALL SELECT ticker, "month", 'max_high', max_high FROM w
UNION ALL SELECT ticker, "month", 'total_volume', total_volume FROM w
