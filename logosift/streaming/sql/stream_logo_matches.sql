-- Final logo matches of the embedding stream: per valid row, earlier valid rows within 6 hash bits and the earliest of them.
WITH v AS (
    SELECT DISTINCT vector_id, filename, phash, extracted_at FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
)
SELECT a.vector_id, a.filename, count(b.vector_id) AS matches,
       arg_min(b.filename, (b.extracted_at, b.vector_id)) AS first_match
FROM v a LEFT JOIN v b
  ON bit_count(xor(a.phash, b.phash)) <= 6 AND (b.extracted_at, b.vector_id) < (a.extracted_at, a.vector_id)
GROUP BY a.vector_id, a.filename
