-- Logo download attempts by outcome.
WITH f AS (SELECT DISTINCT fetch_id, logo_url, status_code, octet_length(content) AS n FROM logo_fetches),
o AS (
    SELECT logo_url, CASE WHEN status_code IS NULL THEN 'error'
                          WHEN status_code = 200 AND coalesce(n, 0) > 0 THEN 'ok'
                          WHEN status_code = 200 THEN 'empty'
                          ELSE 'http_' || status_code END AS outcome
    FROM f
)
SELECT outcome, count(*) AS fetches, count(DISTINCT logo_url) AS urls FROM o GROUP BY outcome
