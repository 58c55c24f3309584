WITH d AS (SELECT DISTINCT * FROM price_daily), m AS (SELECT ticker, avg("close") AS mc FROM d GROUP BY ticker)
SELECT d.ticker, d.trade_date, d."close" FROM d JOIN m USING (ticker) WHERE d."close" > m.mc
