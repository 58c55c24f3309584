WITH spending AS (
    SELECT replace(credit_card_no, '-', '') AS credit_card_no, transaction_value::DECIMAL(18, 2) AS amount,
        try_cast(printf('%04d-%02d-%02d', "year", "month", "day") AS DATE) AS spent_on
    FROM (SELECT DISTINCT * FROM card_txn_feed)
    WHERE transaction_value > 0 AND "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
), days AS (
    SELECT credit_card_no, spent_on, sum(amount) AS amount FROM spending WHERE spent_on IS NOT NULL GROUP BY ALL
)
SELECT a.credit_card_no, a.spent_on AS alert_date, sum(b.amount)::DECIMAL(18, 2) AS spent
FROM days a JOIN days b ON a.credit_card_no = b.credit_card_no AND b.spent_on BETWEEN a.spent_on - 6 AND a.spent_on
GROUP BY ALL HAVING sum(b.amount) > 300
