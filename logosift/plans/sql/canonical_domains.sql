-- List entries merged by canonical spelling: trimmed, lower-cased, without scheme, path, one 'www.' or trailing dots.
WITH c AS (
    SELECT record_id, domain,
           rtrim(regexp_replace(split_part(regexp_replace(lower(trim(domain, ' ' || chr(9))), '^https?://', ''), '/', 1),
                                '^www\.', ''), '.') AS canonical
    FROM domain_list WHERE domain IS NOT NULL
)
SELECT canonical, min(record_id) AS first_record_id, count(*) AS records, count(DISTINCT domain) AS spellings
FROM c WHERE canonical <> '' GROUP BY canonical
