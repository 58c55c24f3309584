SELECT DISTINCT transaction_type FROM card_txn_feed ORDER BY transaction_type NULLS FIRST
