-- Every thesaurus path expanded into its prefixes, itself included.
WITH p AS (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL), e AS (SELECT cui, hcd, unnest(generate_series(1, len(string_split(hcd, '.')))) AS depth FROM p)
SELECT cui, hcd, array_to_string(list_slice(string_split(hcd, '.'), 1, depth), '.') AS prefix, CAST(depth AS INTEGER) AS depth FROM e
