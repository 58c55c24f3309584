WITH bodies AS (
    SELECT DISTINCT fetch_seq, body FROM loan_feed WHERE json_valid(body)
), keys AS (
    SELECT fetch_seq, body, unnest(json_keys(body)) AS key_name FROM bodies WHERE json_type(body) = 'OBJECT'
), typed AS (
    SELECT fetch_seq, key_name, json_type(body, '$."' || key_name || '"') AS found FROM keys
)
SELECT key_name, CASE WHEN found = 'VARCHAR' THEN 'string' WHEN found IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(found) ELSE 'number' END AS json_type,
    count(*) AS records, min(fetch_seq) AS first_fetch_seq, max(fetch_seq) AS last_fetch_seq
FROM typed GROUP BY ALL
