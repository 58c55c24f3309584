-- A word is a maximal run of characters outside Unicode White_Space.
WITH words AS (
    SELECT conv_id, turn, role,
           regexp_extract_all(text, '[^\x{09}-\x{0D}\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+') AS w
    FROM conversations
    WHERE text IS NOT NULL
), numbered AS (
    SELECT conv_id, turn, role, unnest(list_transform(w, lambda x, i: {'pos': i, 'word': x})) AS e FROM words
)
SELECT conv_id, turn, role, CAST(e.pos AS INTEGER) AS pos, e.word AS word FROM numbered
