-- Pairs of distinct current hashes at most 6 bits apart, by brute force.
WITH r AS (
    SELECT filename, phash FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, vector_id DESC) = 1
),
h AS (SELECT phash, count(*) AS files FROM r GROUP BY phash)
SELECT a.phash AS hash_a, b.phash AS hash_b, CAST(bit_count(xor(a.phash, b.phash)) AS INTEGER) AS hamming,
       1 - bit_count(xor(a.phash, b.phash)) / 64.0 AS similarity, a.files AS files_a, b.files AS files_b
FROM h a JOIN h b ON a.phash < b.phash AND bit_count(xor(a.phash, b.phash)) <= 6
