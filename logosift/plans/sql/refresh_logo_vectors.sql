-- The latest valid embedding of every logo file.
SELECT filename, vector_id, domain, model, vector, phash, extracted_at
FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, vector_id DESC) = 1
