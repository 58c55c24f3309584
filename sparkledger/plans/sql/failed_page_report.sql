WITH a AS (SELECT DISTINCT * FROM api_pages)
SELECT feed, page, count(*) AS attempts, count(*) FILTER (WHERE http_status <> 200) AS failed_attempts,
       arg_max(http_status, fetched_at) AS last_status, bool_or(http_status = 200) AS recovered
FROM a GROUP BY feed, page HAVING count(*) FILTER (WHERE http_status <> 200) > 0
