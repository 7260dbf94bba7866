-- Every scrape result row with its schema check and the first failed check.
SELECT row_no, domain, status, problem IS NULL AS valid, problem
FROM (
    SELECT row_no, domain, status,
           CASE WHEN domain IS NULL THEN 'no_domain'
                WHEN status NOT IN ('success', 'no_logo_found', 'fail', 'exception', 'timeout') THEN 'bad_status'
                WHEN status = 'success' AND logo_url IS NULL THEN 'no_logo_url' END AS problem
    FROM scrape_export
)
