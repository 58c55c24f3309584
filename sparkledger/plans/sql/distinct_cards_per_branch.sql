SELECT branch_code, count(DISTINCT credit_card_no) AS distinct_cards, count(DISTINCT cust_ssn) AS distinct_customers
FROM card_txn_feed GROUP BY branch_code
