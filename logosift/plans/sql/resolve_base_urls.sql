-- Each crawled domain's base URL: the first terminal variant, using the earliest probe of each variant.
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
         QUALIFY row_number() OVER (PARTITION BY domain ORDER BY variant_rank) = 1)
SELECT d.domain,
       CASE WHEN t.verdict IN ('ok', 'spa') THEN t.final_url END AS base_url,
       CASE WHEN t.verdict = 'broken' THEN 'site not found/not working'
            WHEN t.verdict = 'spa' THEN 'spa_suspected'
            WHEN t.verdict IS NULL THEN 'no_working_variant' END AS reason,
       t.variant_rank AS decided_rank
FROM (SELECT DISTINCT domain FROM probe_log) d LEFT JOIN term t USING (domain)
