-- Probe verdict counts per URL variant.
WITH p AS (SELECT DISTINCT probe_id, domain, variant_rank, error_kind, head_status, status_code, body_head, body_length FROM probe_log),
v AS (
    SELECT domain, variant_rank,
           CASE WHEN error_kind IS NOT NULL THEN 'error'
                WHEN head_status >= 400 THEN 'head_rejected'
                WHEN contains(CAST(body_head AS VARCHAR), '<html') AND status_code = 200 THEN 'ok'
                WHEN contains(CAST(body_head AS VARCHAR), '<html') THEN 'broken'
                WHEN status_code = 200 AND body_length <= 46 THEN 'spa'
                ELSE 'not_html' END AS verdict
    FROM p
)
SELECT variant_rank, verdict, count(*) AS probes, count(DISTINCT domain) AS domains FROM v GROUP BY variant_rank, verdict
