WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL AND length(coalesce(credit_card_no, '')) <= 20 AND length(coalesce(transaction_type, '')) <= 50
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), usable AS (
    SELECT DISTINCT *, coalesce("action" = 'cancel', false) AS cancelled FROM card_txn_corrections
    WHERE transaction_id IS NOT NULL AND (coalesce("action" = 'cancel', false) OR (
        "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
        AND length(coalesce(credit_card_no, '')) <= 20 AND length(coalesce(transaction_type, '')) <= 50))
), last AS (
    SELECT * FROM usable WHERE (transaction_id, correction_seq) IN (SELECT transaction_id, max(correction_seq) FROM usable GROUP BY 1)
)
SELECT transaction_id, credit_card_no, cust_ssn, branch_code, "day", "month", "year", transaction_type, transaction_value, timeid,
    CAST(NULL AS BIGINT) AS last_correction_seq
FROM loaded WHERE transaction_id NOT IN (SELECT transaction_id FROM last)
UNION ALL
SELECT transaction_id, credit_card_no, cust_ssn, branch_code, "day", "month", "year", transaction_type, transaction_value,
    printf('%04d%02d%02d', "year", "month", "day"), correction_seq
FROM last WHERE NOT cancelled
