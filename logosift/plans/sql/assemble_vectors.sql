-- The clustering set's feature vectors: embedding values followed by the 64 hash bits.
WITH r AS (
    SELECT filename, model, vector, phash FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, vector_id DESC) = 1
)
SELECT filename,
       list_concat(list_transform(vector, lambda x: CAST(x AS DOUBLE)),
                   list_transform(range(64), lambda i: CAST((phash >> (63 - i)) & 1 AS DOUBLE))) AS features
FROM r WHERE model = 'resnet34-avgpool'
