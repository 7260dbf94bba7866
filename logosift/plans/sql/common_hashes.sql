-- The 20 logo hashes held by most current files.
WITH r AS (
    SELECT filename, domain, phash FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, vector_id DESC) = 1
)
SELECT phash, count(*) AS files, count(DISTINCT domain) AS domains FROM r GROUP BY phash
ORDER BY files DESC, phash LIMIT 20
