WITH c AS (
    SELECT ssn, array_to_string(list_transform(string_split(first_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name, lower(middle_name) AS middle_name, array_to_string(list_transform(string_split(last_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
           credit_card_no, street_name, apt_no, concat_ws(',', street_name, apt_no) AS address, cust_city, cust_state,
           cust_country, cust_zip,
           CASE WHEN cust_phone IS NOT NULL THEN '(XXX)' || substr(cust_phone, 1, 3) || '-' || substr(cust_phone, 4, 4) END AS cust_phone,
           cust_email, last_updated
    FROM card_customer_feed
), k AS (SELECT ssn, count(*) AS key_count FROM card_customer_feed GROUP BY ssn), t AS (
    SELECT c.ssn, c.last_updated, k.key_count,
           list_filter([CASE WHEN length(first_name) > 50 THEN 'first_name' END,
                     CASE WHEN length(middle_name) > 50 THEN 'middle_name' END,
                     CASE WHEN length(last_name) > 50 THEN 'last_name' END,
                     CASE WHEN length(credit_card_no) > 20 THEN 'credit_card_no' END,
                     CASE WHEN length(street_name) > 100 THEN 'street_name' END,
                     CASE WHEN length(apt_no) > 10 THEN 'apt_no' END,
                     CASE WHEN length(cust_city) > 50 THEN 'cust_city' END,
                     CASE WHEN length(cust_state) > 50 THEN 'cust_state' END,
                     CASE WHEN length(cust_country) > 50 THEN 'cust_country' END,
                     CASE WHEN length(cust_zip) > 10 THEN 'cust_zip' END,
                     CASE WHEN length(cust_phone) > 20 THEN 'cust_phone' END,
                     CASE WHEN length(cust_email) > 100 THEN 'cust_email' END,
                     CASE WHEN length(last_updated) > 50 THEN 'last_updated' END,
                     CASE WHEN length(address) > 200 THEN 'address' END], lambda x: x IS NOT NULL) AS over_length
    FROM c JOIN k ON c.ssn IS NOT DISTINCT FROM k.ssn
)
SELECT ssn, last_updated, key_count, over_length, key_count = 1 AND len(over_length) = 0 AND ssn IS NOT NULL AS ok FROM t
