SELECT ssn, row_number() OVER (ORDER BY md5('7:' || ssn), ssn) AS shuffle_pos
FROM (SELECT DISTINCT ssn FROM card_customer_feed WHERE ssn IS NOT NULL)
