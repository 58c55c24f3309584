SELECT p.credit_card_no, p.cust_ssn,
       EXISTS (SELECT 1 FROM card_customer_feed c WHERE c.ssn = p.cust_ssn AND c.credit_card_no = p.credit_card_no) AS matched
FROM (SELECT DISTINCT credit_card_no, cust_ssn FROM card_txn_feed) p
