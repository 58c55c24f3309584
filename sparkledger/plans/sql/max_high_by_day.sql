SELECT trade_date, max(high) AS max_high FROM price_daily GROUP BY trade_date
