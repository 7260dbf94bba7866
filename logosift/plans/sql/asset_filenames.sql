-- Stored file name of every downloadable logo: domain with '.' as '_' plus the URL path's extension.
WITH t AS (
    SELECT row_no, domain, logo_url,
           split_part(regexp_extract(regexp_replace(logo_url, '^([A-Za-z][A-Za-z0-9+.\-]*:)?(//[^/?#]*)?', ''),
                                     '^[^?#]*'), '/', -1) AS seg
    FROM scrape_export WHERE status = 'success' AND domain IS NOT NULL AND logo_url IS NOT NULL
),
e AS (SELECT *, regexp_extract(split_part(seg, ';', 1), '^\.*[^.].*(\.[^.]*)$', 1) AS raw_ext FROM t)
SELECT row_no, domain, logo_url, CASE WHEN raw_ext = '' THEN '.png' ELSE lower(raw_ext) END AS ext,
       replace(domain, '.', '_') || CASE WHEN raw_ext = '' THEN '.png' ELSE lower(raw_ext) END AS filename
FROM e
