WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), t AS (
    SELECT cust_ssn, count(*) AS txn_count, CAST(sum(CAST(transaction_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_value
    FROM loaded GROUP BY cust_ssn HAVING sum(CAST(transaction_value AS DECIMAL(18,2))) IS NOT NULL
), cust_latest AS (
    SELECT * FROM card_customer_feed
    QUALIFY row_number() OVER (PARTITION BY ssn ORDER BY CAST(last_updated AS TIMESTAMPTZ) DESC NULLS LAST, last_updated DESC) = 1
), cust AS (
    SELECT ssn, array_to_string(list_transform(string_split(first_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name, lower(middle_name) AS middle_name, array_to_string(list_transform(string_split(last_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
           credit_card_no, street_name, apt_no, concat_ws(',', street_name, apt_no) AS address, cust_city, cust_state,
           cust_country, cust_zip,
           CASE WHEN cust_phone IS NOT NULL THEN '(XXX)' || substr(cust_phone, 1, 3) || '-' || substr(cust_phone, 4, 4) END AS cust_phone,
           cust_email, last_updated
    FROM cust_latest
)
SELECT CAST(row_number() OVER (ORDER BY t.total_value DESC, t.cust_ssn) AS INTEGER) AS "rank", t.cust_ssn,
       concat_ws(' ', c.first_name, c.last_name) AS full_name, t.txn_count, t.total_value
FROM t LEFT JOIN cust c ON c.ssn = t.cust_ssn
ORDER BY t.total_value DESC, t.cust_ssn LIMIT 10
