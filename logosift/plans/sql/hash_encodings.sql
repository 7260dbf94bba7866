-- Each current logo hash in hex and as 64 bits, first bit most significant.
WITH r AS (
    SELECT filename, vector_id, phash FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, vector_id DESC) = 1
)
SELECT vector_id, filename, phash, lower(lpad(hex(phash), 16, '0')) AS hex,
       list_transform(range(64), lambda i: CAST((phash >> (63 - i)) & 1 AS INTEGER)) AS bits,
       CAST(bit_count(phash) AS INTEGER) AS ones
FROM r
