WITH events_once AS (
    SELECT DISTINCT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
), marked AS (
    SELECT *, CASE WHEN ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 4 HOUR THEN 0 ELSE 1 END AS begins FROM events_once
), numbered AS (
    SELECT *, sum(begins) OVER (PARTITION BY user_id ORDER BY ts ROWS UNBOUNDED PRECEDING) AS session FROM marked
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count, count(*) FILTER (event_type = 'purchase') AS purchases
FROM numbered GROUP BY user_id, session
