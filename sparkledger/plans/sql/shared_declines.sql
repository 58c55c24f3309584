WITH days AS (
    SELECT DISTINCT ticker, trade_date, "close" FROM price_daily WHERE "close" > 0
), peaks AS (
    SELECT *, max("close") OVER (PARTITION BY ticker ORDER BY trade_date ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS peak FROM days
), runs AS (
    SELECT *, coalesce("close" < peak, false) AS down,
        sum(CASE WHEN coalesce("close" < peak, false) THEN 0 ELSE 1 END) OVER (PARTITION BY ticker ORDER BY trade_date) AS run
    FROM peaks
), declines AS (
    SELECT ticker, min(trade_date) AS first_day, max(trade_date) AS last_day, 1 - min("close") / max(peak) AS fall
    FROM runs WHERE down GROUP BY ticker, run
)
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, greatest(a.first_day, b.first_day) AS overlap_start,
    least(a.last_day, b.last_day) AS overlap_end,
    (least(a.last_day, b.last_day) - greatest(a.first_day, b.first_day) + 1)::INTEGER AS days, a.fall AS fall_a, b.fall AS fall_b
FROM declines a JOIN declines b ON a.ticker < b.ticker AND a.first_day <= b.last_day AND b.first_day <= a.last_day
