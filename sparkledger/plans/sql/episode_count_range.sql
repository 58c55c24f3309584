WITH attempts AS (SELECT DISTINCT ON (feed, page, fetched_at) * FROM api_pages),
good AS (
    SELECT body FROM attempts
    WHERE feed = 'characters' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
), elems AS (
    SELECT unnest(json_extract(body, '$.results[*]')) AS e FROM good
    WHERE json_type(body, '$.results') = 'ARRAY'
)
SELECT json_extract_string(e, '$.species') AS species, json_extract_string(e, '$.status') AS status,
       count(*) AS characters,
       CAST(min(coalesce(json_array_length(e, '$.episode'), 0)) AS INTEGER) AS min_episodes,
       CAST(max(coalesce(json_array_length(e, '$.episode'), 0)) AS INTEGER) AS max_episodes
FROM elems
WHERE json_type(e) = 'OBJECT' AND json_exists(e, '$.species')
GROUP BY 1, 2
