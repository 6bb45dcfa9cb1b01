-- Concept-level ancestors from paths with the shortest distance.
WITH p AS (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL), pre AS (SELECT cui, hcd, s, k, array_to_string(list_slice(string_split(hcd, '.'), 1, k), '.') AS prefix FROM (
  SELECT cui, hcd, len(string_split(hcd, '.')) AS s, unnest(generate_series(1, len(string_split(hcd, '.')) - 1)) AS k FROM p WHERE len(string_split(hcd, '.')) >= 2))
SELECT pre.cui, q.cui AS ancestor_cui, CAST(min(pre.s - pre.k) AS INTEGER) AS distance
FROM pre JOIN p q ON pre.prefix = q.hcd GROUP BY pre.cui, q.cui
