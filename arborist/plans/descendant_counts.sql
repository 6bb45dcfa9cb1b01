-- Paths and concepts anywhere below every path.
WITH p AS (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL), pre AS (SELECT cui, hcd, s, k, array_to_string(list_slice(string_split(hcd, '.'), 1, k), '.') AS prefix FROM (
  SELECT cui, hcd, len(string_split(hcd, '.')) AS s, unnest(generate_series(1, len(string_split(hcd, '.')) - 1)) AS k FROM p WHERE len(string_split(hcd, '.')) >= 2)),
b AS (SELECT prefix, count(DISTINCT hcd) AS dp, count(DISTINCT cui) AS dc FROM pre GROUP BY prefix)
SELECT t.hcd AS treenum, CAST(coalesce(b.dp, 0) AS BIGINT) AS descendant_paths, CAST(coalesce(b.dc, 0) AS BIGINT) AS descendant_concepts
FROM (SELECT DISTINCT hcd FROM p) t LEFT JOIN b ON t.hcd = b.prefix
