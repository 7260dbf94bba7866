-- Summary of every current embedding: derived domain, width, hash in hex and the first five values rounded half to even.
WITH r AS (
    SELECT filename, vector, phash FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, vector_id DESC) = 1
)
SELECT filename,
       regexp_replace(replace(split_part(filename, '.', 1), '_', '.'), '^\s+|\s+$', '', 'g') AS domain,
       CAST(len(vector) AS INTEGER) AS dims, lower(lpad(hex(phash), 16, '0')) AS phash_hex,
       list_transform(vector[1:5], lambda x: round_even(CAST(x AS DOUBLE), 2)) AS head
FROM r
