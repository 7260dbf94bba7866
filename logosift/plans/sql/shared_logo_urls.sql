-- The 20 logo URLs used by most distinct domains (at least two).
SELECT logo_url, count(DISTINCT domain) AS domains
FROM scrape_export WHERE status = 'success' AND logo_url IS NOT NULL
GROUP BY logo_url HAVING count(DISTINCT domain) >= 2
ORDER BY domains DESC, logo_url LIMIT 20
