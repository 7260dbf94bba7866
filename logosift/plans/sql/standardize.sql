-- z-scores of the clustering set's feature vectors with population deviation; constant positions give 0.
WITH r AS (
    SELECT filename, model, vector, phash FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, vector_id DESC) = 1
),
a AS (
    SELECT filename,
           list_concat(list_transform(vector, lambda x: CAST(x AS DOUBLE)),
                       list_transform(range(64), lambda i: CAST((phash >> (63 - i)) & 1 AS DOUBLE))) AS features
    FROM r WHERE model = 'resnet34-avgpool'
),
u AS (SELECT filename, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM a),
m AS (SELECT j, avg(x) AS mu, stddev_pop(x) AS sd FROM u GROUP BY j)
SELECT filename, list(CASE WHEN sd = 0 THEN 0.0 ELSE (x - mu) / sd END ORDER BY j) AS z
FROM u JOIN m USING (j) GROUP BY filename
