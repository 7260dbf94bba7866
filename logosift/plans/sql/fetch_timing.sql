-- Probe speed over distinct probe rows: attempts, slow attempts, domains, time span and domains per second.
WITH p AS (SELECT DISTINCT probe_id, domain, elapsed_s, fetched_at FROM probe_log),
s AS (
    SELECT count(*) AS attempts, count(*) FILTER (WHERE elapsed_s > 8) AS slow_attempts,
           count(DISTINCT domain) AS domains,
           (epoch_us(max(fetched_at)) - epoch_us(min(fetched_at))) / 1e6 AS span_s
    FROM p
)
SELECT attempts, slow_attempts, domains, span_s,
       CASE WHEN span_s > 0 THEN domains / span_s END AS domains_per_s
FROM s
