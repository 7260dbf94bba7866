-- Each domain's most recent home page and its length in characters.
SELECT domain, page_id, url, fetched_at, length(html) AS html_chars
FROM site_pages
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY fetched_at DESC, page_id DESC) = 1
