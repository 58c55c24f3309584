SELECT ssn, CAST(row_number() OVER (ORDER BY md5('42:' || ssn), ssn) AS INTEGER) AS sample_rank
FROM (SELECT DISTINCT ssn FROM card_customer_feed WHERE ssn IS NOT NULL)
ORDER BY md5('42:' || ssn), ssn LIMIT 100
