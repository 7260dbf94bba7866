-- Each non-null domain string once, with its first record id, its position in first-listed order and its row count.
WITH d AS (
    SELECT domain, min(record_id) AS seq, count(*) AS n_records
    FROM domain_list WHERE domain IS NOT NULL GROUP BY domain
)
SELECT domain, seq, row_number() OVER (ORDER BY seq) AS rank, n_records FROM d
