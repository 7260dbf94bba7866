-- The 20 hosts that most distinct domains resolve to (at least two).
WITH p AS (SELECT DISTINCT probe_id, domain, variant_rank, error_kind, head_status, status_code, body_head, body_length,
                  final_url, fetched_at FROM probe_log),
v AS (
    SELECT *, CASE WHEN error_kind IS NOT NULL THEN 'error'
                   WHEN head_status >= 400 THEN 'head_rejected'
                   WHEN contains(CAST(body_head AS VARCHAR), '<html') AND status_code = 200 THEN 'ok'
                   WHEN contains(CAST(body_head AS VARCHAR), '<html') THEN 'broken'
                   WHEN status_code = 200 AND body_length <= 46 THEN 'spa'
                   ELSE 'not_html' END AS verdict
    FROM p
),
chosen AS (SELECT * FROM v QUALIFY row_number() OVER (PARTITION BY domain, variant_rank ORDER BY fetched_at, probe_id) = 1),
term AS (SELECT * FROM chosen WHERE verdict IN ('ok', 'broken', 'spa')
         QUALIFY row_number() OVER (PARTITION BY domain ORDER BY variant_rank) = 1),
based AS (SELECT domain, final_url AS base_url FROM term WHERE verdict IN ('ok', 'spa') AND final_url IS NOT NULL)
SELECT lower(regexp_extract(base_url, '://([^/?#]*)', 1)) AS host, count(DISTINCT domain) AS domains
FROM based GROUP BY host HAVING count(DISTINCT domain) >= 2
ORDER BY domains DESC, host LIMIT 20
