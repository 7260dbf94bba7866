-- Final hourly verdict counts of the probe stream: distinct probes per UTC hour of fetched_at and verdict.
WITH p AS (SELECT DISTINCT probe_id, error_kind, head_status, status_code, body_head, body_length, fetched_at FROM probe_log),
v AS (
    SELECT date_trunc('hour', fetched_at) AS window_start,
           CASE WHEN error_kind IS NOT NULL THEN 'error'
                WHEN head_status >= 400 THEN 'head_rejected'
                WHEN contains(CAST(body_head AS VARCHAR), '<html') AND status_code = 200 THEN 'ok'
                WHEN contains(CAST(body_head AS VARCHAR), '<html') THEN 'broken'
                WHEN status_code = 200 AND body_length <= 46 THEN 'spa'
                ELSE 'not_html' END AS verdict
    FROM p
)
SELECT window_start, verdict, count(*) AS probes FROM v GROUP BY window_start, verdict
