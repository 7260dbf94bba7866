-- Scrape results eligible for download.
SELECT row_no, domain, base_url, logo_url, status, error, html_length
FROM scrape_export WHERE status = 'success' AND domain IS NOT NULL AND logo_url IS NOT NULL
