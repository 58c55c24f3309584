WITH raw AS (
    SELECT *, CASE WHEN "year" IS NOT NULL AND "month" IS NOT NULL AND "day" IS NOT NULL
                   THEN printf('%04d%02d%02d', "year", "month", "day") END AS timeid
    FROM card_txn_feed
), d AS (SELECT DISTINCT * FROM raw),
loaded AS (
    SELECT * FROM d
    WHERE timeid IS NOT NULL AND length(coalesce(credit_card_no, '')) <= 20 AND length(coalesce(transaction_type, '')) <= 50
      AND transaction_id IN (SELECT transaction_id FROM d GROUP BY transaction_id HAVING count(*) = 1)
), versions AS (
    SELECT ssn, cust_city, cust_state, cust_zip, try_cast(last_updated AS TIMESTAMPTZ) AS valid_from,
        row_number() OVER (PARTITION BY ssn ORDER BY try_cast(last_updated AS TIMESTAMPTZ) NULLS FIRST, last_updated) AS version
    FROM (SELECT DISTINCT * FROM card_customer_feed)
), dated AS (
    SELECT *, valid_from AT TIME ZONE 'UTC' AS utc FROM versions
)
SELECT t.transaction_id, t.cust_ssn, t."year", t."month", t."day", v.version::INTEGER AS version, v.valid_from, v.cust_city, v.cust_state, v.cust_zip
FROM loaded t LEFT JOIN dated v ON v.ssn = t.cust_ssn AND v.version = (
    SELECT max(w.version) FROM dated w WHERE w.ssn = t.cust_ssn
        AND (w.valid_from IS NULL OR (year(w.utc), month(w.utc), day(w.utc)) <= (t."year", t."month", t."day"))
)
