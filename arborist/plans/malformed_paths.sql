-- Thesaurus positions whose path is missing or not well formed.
SELECT DISTINCT position_id, cui, hcd, CASE WHEN hcd IS NULL THEN 'null_path' ELSE 'bad_format' END AS problem
FROM positions WHERE sab = 'MSH' AND (hcd IS NULL OR NOT regexp_full_match(hcd, '[A-Z][0-9]{2}(\.[0-9]{3,})*'))
