-- The verdict of every distinct probe row and whether it ends the search for its domain.
WITH p AS (SELECT DISTINCT probe_id, domain, variant_rank, error_kind, head_status, status_code, body_head, body_length FROM probe_log),
v AS (
    SELECT probe_id, domain, variant_rank,
           CASE WHEN error_kind IS NOT NULL THEN 'error'
                WHEN head_status >= 400 THEN 'head_rejected'
                WHEN contains(CAST(body_head AS VARCHAR), '<html') AND status_code = 200 THEN 'ok'
                WHEN contains(CAST(body_head AS VARCHAR), '<html') THEN 'broken'
                WHEN status_code = 200 AND body_length <= 46 THEN 'spa'
                ELSE 'not_html' END AS verdict
    FROM p
)
SELECT probe_id, domain, variant_rank, verdict, verdict IN ('ok', 'broken', 'spa') AS terminal FROM v
