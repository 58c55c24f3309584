SELECT doc_id, CAST(i AS INTEGER) AS ordinal, m[i] AS "match"
FROM (SELECT doc_id, regexp_extract_all(text, '[0-9]+') AS m FROM documents WHERE text IS NOT NULL), range(1, 100000) t(i)
WHERE i <= len(m)
