SELECT ssn, last_updated, cust_zip,
       list_filter([CASE WHEN ssn IS NULL OR ssn NOT BETWEEN 100000000 AND 999999999 THEN 'ssn' END,
                    CASE WHEN cust_zip IS NULL OR NOT regexp_full_match(cust_zip, '[0-9]{5}') THEN 'zip' END], lambda x: x IS NOT NULL) AS failed_rules
FROM (SELECT DISTINCT * FROM card_customer_feed)
