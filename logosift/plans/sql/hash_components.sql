-- Connected components of current logos linked by hashes at most 6 bits apart, by transitive closure.
WITH RECURSIVE r AS (
    SELECT filename, domain, phash FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, vector_id DESC) = 1
),
e AS (SELECT a.filename AS s, b.filename AS d FROM r a JOIN r b ON bit_count(xor(a.phash, b.phash)) <= 6),
reach(s, d) AS (SELECT s, d FROM e UNION SELECT reach.s, e.d FROM reach JOIN e ON reach.d = e.s)
SELECT reach.s AS filename, min(reach.d) AS component, count(*) AS size, count(DISTINCT r.domain) AS domains
FROM reach JOIN r ON r.filename = reach.d GROUP BY reach.s
