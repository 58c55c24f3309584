WITH d AS (
    SELECT *, count(*) AS copies FROM card_txn_feed GROUP BY ALL
), v AS (
    SELECT transaction_id AS id, count(*) AS versions FROM d WHERE transaction_id IS NOT NULL GROUP BY 1
), r AS (
    SELECT d.*, list_filter([
        CASE WHEN versions > 1 THEN 'conflicting id' END,
        CASE WHEN "year" IS NULL OR "month" IS NULL OR "day" IS NULL THEN 'missing date part' END,
        CASE WHEN length(credit_card_no) > 20 OR length(transaction_type) > 50 THEN 'text too long' END,
        CASE WHEN transaction_id IS NULL THEN 'missing transaction_id' END
    ], lambda x: x IS NOT NULL) AS reasons
    FROM d LEFT JOIN v ON v.id = d.transaction_id
)
SELECT transaction_id, credit_card_no, cust_ssn, branch_code, "day", "month", "year", transaction_type, transaction_value, copies, reasons
FROM r WHERE len(reasons) > 0
