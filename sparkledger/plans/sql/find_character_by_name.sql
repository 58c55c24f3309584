WITH attempts AS (SELECT DISTINCT ON (feed, page, fetched_at) * FROM api_pages),
good AS (
    SELECT body FROM attempts
    WHERE feed = 'characters' AND http_status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
      AND json_type(body, '$.results') = 'ARRAY'
), elems AS (
    SELECT unnest(json_extract(body, '$.results[*]')) AS e FROM good
), chars AS (
    SELECT CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN TRY_CAST(json_extract(e, '$.id') AS BIGINT) END AS id,
           json_extract_string(e, '$.name') AS name, json_extract_string(e, '$.status') AS status
    FROM elems
    WHERE json_type(e) = 'OBJECT'
), ranked AS (
    SELECT lower(name) AS name_key, id, name, status,
           row_number() OVER (PARTITION BY lower(name) ORDER BY id NULLS LAST, name, status NULLS FIRST) AS rn
    FROM chars
    WHERE name IS NOT NULL
)
SELECT name_key, id, name, status FROM ranked WHERE rn = 1
