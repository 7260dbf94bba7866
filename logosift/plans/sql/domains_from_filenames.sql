-- Site domain recovered from each stored logo file name.
SELECT DISTINCT filename,
       regexp_replace(replace(split_part(filename, '.', 1), '_', '.'), '^\s+|\s+$', '', 'g') AS derived_domain
FROM logo_vectors
