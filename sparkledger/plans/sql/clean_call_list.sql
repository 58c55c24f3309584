SELECT customer_id, first_name,
       regexp_replace(regexp_replace(regexp_replace(last_name, '^\.+', ''), '^/+', ''), '_+$', '') AS last_name,
       regexp_replace(phone_number, '[^A-Za-z0-9]', '', 'g') AS phone_number, address, paying_customer, do_not_contact
FROM (SELECT DISTINCT * FROM call_list)
