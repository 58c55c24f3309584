SELECT ssn, array_to_string(list_transform(string_split(first_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS first_name, lower(middle_name) AS middle_name, array_to_string(list_transform(string_split(last_name, ' '), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS last_name,
       credit_card_no, street_name, apt_no, concat_ws(',', street_name, apt_no) AS address, cust_city, cust_state, cust_country, cust_zip,
       CASE WHEN cust_phone IS NOT NULL THEN '(XXX)' || substr(cust_phone, 1, 3) || '-' || substr(cust_phone, 4, 4) END AS cust_phone,
       cust_email, last_updated
FROM card_customer_feed
