WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), b AS (
    SELECT branch_code, arg_max(branch_state, (CAST(last_updated AS TIMESTAMPTZ), last_updated)) AS branch_state
    FROM card_branch_feed GROUP BY branch_code
)
SELECT b.branch_state, count(*) AS txn_count, CAST(sum(CAST(l.transaction_value AS DECIMAL(18,2))) AS DECIMAL(18,2)) AS total_value
FROM loaded l LEFT JOIN b ON b.branch_code = l.branch_code GROUP BY b.branch_state
