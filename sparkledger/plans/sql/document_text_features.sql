-- White space: Unicode White_Space plus the ASCII information separators U+001C to U+001F,
-- as a general-purpose language's str.split sees it.
SELECT doc_id,
       CAST(length(text) AS INTEGER) AS n_chars,
       contains(text, '@') AS has_at,
       CAST((length(text) - length(replace(text, 'the', ''))) / 3 AS INTEGER) AS the_count,
       array_to_string(list_reverse(string_split(text, '')), '') = text AS is_palindrome,
       regexp_matches(text, '^[\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]*[A-Za-z_][A-Za-z0-9_]*([\x{09}-\x{0D}\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|$)') AS starts_identifier
FROM documents
