WITH body AS (
    SELECT * FROM shop_order_lines
    WHERE coalesce(order_id <> 'Order ID', TRUE) AND (order_id IS NOT NULL OR product IS NOT NULL)
), typed AS (
    SELECT CAST(order_id AS BIGINT) AS order_id, product, CAST(quantity_ordered AS INTEGER) AS quantity_ordered,
           CAST(trim(price_each) AS DECIMAL(10,2)) AS price_each, try_strptime(order_date, '%m/%d/%y %H:%M') AS order_date,
           purchase_address, source_file
    FROM body
    WHERE regexp_full_match(order_id, '[0-9]+') AND regexp_full_match(quantity_ordered, '[0-9]+')
      AND regexp_full_match(trim(price_each), '[0-9]+(\.[0-9]+)?') AND try_strptime(order_date, '%m/%d/%y %H:%M') IS NOT NULL
), loaded AS (
    SELECT *, CAST(quantity_ordered * price_each AS DECIMAL(12,2)) AS total_price FROM typed
)
SELECT * FROM loaded
