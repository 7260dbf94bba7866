-- For every current logo: other rows with the same hash, within 6 bits, and their other domains, by brute force.
WITH r AS (
    SELECT filename, domain, phash FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, vector_id DESC) = 1
)
SELECT a.filename,
       count(b.filename) FILTER (WHERE b.phash = a.phash) AS same_hash,
       count(b.filename) AS near,
       count(DISTINCT b.domain) FILTER (WHERE a.domain IS NULL OR b.domain <> a.domain) AS near_domains
FROM r a LEFT JOIN r b ON a.filename <> b.filename AND bit_count(xor(a.phash, b.phash)) <= 6
GROUP BY a.filename
