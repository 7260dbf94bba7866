-- Greedy near-duplicate removal in filename order, by a sequential recursive scan.
WITH RECURSIVE r AS (
    SELECT filename, phash FROM logo_vectors WHERE len(vector) = 512 AND phash IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY filename ORDER BY extracted_at DESC, vector_id DESC) = 1
),
o AS (SELECT row_number() OVER (ORDER BY filename) AS i, filename, phash FROM r),
g(i, kept_f, kept_h) AS (
    SELECT 0, CAST([] AS VARCHAR[]), CAST([] AS BIGINT[])
    UNION ALL
    SELECT o.i,
           CASE WHEN len(list_filter(g.kept_h, lambda h: bit_count(xor(h, o.phash)) <= 6)) = 0
                THEN list_append(g.kept_f, o.filename) ELSE g.kept_f END,
           CASE WHEN len(list_filter(g.kept_h, lambda h: bit_count(xor(h, o.phash)) <= 6)) = 0
                THEN list_append(g.kept_h, o.phash) ELSE g.kept_h END
    FROM g JOIN o ON o.i = g.i + 1
),
fin AS (SELECT kept_f, kept_h FROM g ORDER BY i DESC LIMIT 1),
k AS (SELECT unnest(kept_f) AS kf, unnest(kept_h) AS kh, generate_subscripts(kept_f, 1) AS pos FROM fin)
SELECT o.filename, o.phash, bool_or(k.kf = o.filename) AS kept,
       CASE WHEN bool_or(k.kf = o.filename) THEN o.filename
            ELSE arg_min(k.kf, k.pos) FILTER (WHERE bit_count(xor(k.kh, o.phash)) <= 6) END AS representative
FROM o, k GROUP BY o.filename, o.phash
