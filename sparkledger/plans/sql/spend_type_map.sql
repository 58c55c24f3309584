WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), per_type AS (
    SELECT cust_ssn, transaction_type, count(*) AS n FROM loaded GROUP BY cust_ssn, transaction_type
), per_customer AS (
    SELECT cust_ssn,
           coalesce(map_from_entries(list({'k': transaction_type, 'v': n}) FILTER (WHERE transaction_type IS NOT NULL)), MAP {}) AS type_counts,
           coalesce(list(transaction_type ORDER BY n DESC, transaction_type) FILTER (WHERE transaction_type IS NOT NULL), []) AS types_by_count,
           coalesce(bool_or(transaction_type = 'Test'), false) AS has_test
    FROM per_type GROUP BY cust_ssn
)
SELECT cust_ssn, type_counts, types_by_count, types_by_count[1] AS top_type, has_test FROM per_customer
