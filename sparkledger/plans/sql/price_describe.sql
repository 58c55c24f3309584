WITH d AS (SELECT DISTINCT * FROM price_daily)
SELECT 1 AS position, 'open' AS column_name, count("open") AS n, avg("open") AS mean, stddev_samp("open") AS stddev, min("open") AS min_value, max("open") AS max_value FROM d
UNION ALL SELECT 2, 'high', count(high), avg(high), stddev_samp(high), min(high), max(high) FROM d
UNION ALL SELECT 3, 'low', count(low), avg(low), stddev_samp(low), min(low), max(low) FROM d
UNION ALL SELECT 4, 'close', count("close"), avg("close"), stddev_samp("close"), min("close"), max("close") FROM d
UNION ALL SELECT 5, 'adj_close', count(adj_close), avg(adj_close), stddev_samp(adj_close), min(adj_close), max(adj_close) FROM d
UNION ALL SELECT 6, 'volume', count(volume), avg(volume), stddev_samp(volume), CAST(min(volume) AS DOUBLE), CAST(max(volume) AS DOUBLE) FROM d
