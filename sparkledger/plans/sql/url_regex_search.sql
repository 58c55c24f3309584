SELECT page_id, regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/:?#]+)') AS matched,
       CASE WHEN regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/:?#]+)') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/:?#]+)', 1) END AS scheme,
       CASE WHEN regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/:?#]+)') THEN regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/:?#]+)', 2) END AS host,
       CASE WHEN regexp_matches(url, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/:?#]+)') THEN lower(regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://([^/:?#]+)', 1)) = 'https' END AS is_https
FROM pages
