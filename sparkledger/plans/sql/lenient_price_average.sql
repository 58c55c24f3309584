WITH p AS (
    SELECT product, CASE WHEN regexp_full_match(trim(price_each), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)') THEN CAST(trim(price_each) AS DOUBLE) END AS v
    FROM shop_order_lines WHERE product IS NOT NULL AND price_each IS NOT NULL
)
SELECT product, coalesce(sum(v), 0) / count(*) AS lenient_mean, avg(v) AS valid_mean, count(*) FILTER (WHERE v IS NULL) AS skipped
FROM p GROUP BY product
