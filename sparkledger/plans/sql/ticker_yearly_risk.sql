WITH d AS (
    SELECT DISTINCT ticker, trade_date, "close" AS c, CAST(year(trade_date) AS INTEGER) AS y FROM price_daily WHERE "close" > 0
), r AS (
    SELECT *, lag(c) OVER (PARTITION BY ticker ORDER BY trade_date) AS p,
        max(c) OVER (PARTITION BY ticker, y ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
    FROM d
)
SELECT ticker, y AS "year", count(*) AS trading_days,
    arg_max(c, trade_date) / arg_min(coalesce(p, c), trade_date) - 1 AS year_return,
    stddev_samp(c / p - 1) AS volatility, max(1 - c / peak) AS max_drawdown
FROM r GROUP BY ticker, y
