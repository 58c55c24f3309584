WITH texts AS (
    SELECT doc_id, list_transform(regexp_extract_all(text, '[\p{L}\p{Nd}]+'), lambda w: lower(w)) AS words FROM documents
), docs AS (
    SELECT doc_id, words, len(words) AS length FROM texts WHERE len(words) > 0
), terms AS (
    SELECT * FROM (VALUES ('license', 'license'), ('from under', 'from'), ('from under', 'under'), ('"in the"', 'in'), ('"in the"', 'the')) t(query, word)
), counts AS (
    SELECT doc_id, length, word, count(*) AS f
    FROM (SELECT doc_id, length, unnest(words) AS word FROM docs) WHERE word IN (SELECT word FROM terms) GROUP BY ALL
), holding AS (
    SELECT word, count(*) AS n FROM counts GROUP BY ALL
), totals AS (
    SELECT count(*) AS n_docs, avg(length) AS mean_length FROM docs
)
SELECT query, doc_id, sum(ln(1 + (n_docs - n + 0.5) / (n + 0.5)) * 2.2 * f / (f + 1.2 * (0.25 + 0.75 * length / mean_length))) AS score
FROM counts JOIN holding USING (word) JOIN terms USING (word), totals
WHERE query <> '"in the"' OR doc_id IN (SELECT doc_id FROM docs WHERE contains(' ' || array_to_string(words, ' ') || ' ', ' in the '))
GROUP BY ALL
