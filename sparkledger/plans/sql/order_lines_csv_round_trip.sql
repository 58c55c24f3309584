-- Every order line reads back from its CSV file with the text it was written with.
SELECT order_id, product, quantity_ordered, price_each, order_date, purchase_address, source_file
FROM shop_order_lines
