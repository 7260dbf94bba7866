-- The four probed URLs of every distinct listed domain, in probing order.
SELECT d.domain, v.variant_rank, v.prefix || d.domain AS url
FROM (SELECT DISTINCT domain FROM domain_list WHERE domain IS NOT NULL) d,
     (VALUES (0, 'https://www.'), (1, 'https://'), (2, 'http://'), (3, 'http://www.')) v(variant_rank, prefix)
