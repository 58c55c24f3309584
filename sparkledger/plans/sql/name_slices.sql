WITH d AS (SELECT DISTINCT * FROM call_list)
SELECT customer_id,
       substring(first_name, 1, 1) AS first_char,
       CASE WHEN length(first_name) <= 3 THEN first_name
            ELSE substring(first_name, length(first_name) - 2, 3) END AS last_three,
       array_to_string(list_filter(string_split(first_name, ''), lambda ch, i: i % 2 = 1), '') AS every_second,
       array_to_string(list_reverse(string_split(first_name, '')), '') AS reversed_name,
       CASE WHEN strpos(first_name, 'a') = 0 THEN first_name
            ELSE substring(first_name, 1, strpos(first_name, 'a') - 1) || 'A'
                 || substring(first_name, strpos(first_name, 'a') + 1) END AS replaced
FROM d
