SELECT DISTINCT ticker, trade_date, CASE WHEN volume = 0 THEN NULL ELSE high / volume END AS hv_ratio FROM price_daily
