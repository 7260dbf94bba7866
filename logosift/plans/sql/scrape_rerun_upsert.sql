-- The latest scrape result row of every domain.
SELECT domain, row_no, base_url, logo_url, status, error, html_length
FROM scrape_export
QUALIFY row_number() OVER (PARTITION BY domain ORDER BY row_no DESC) = 1
