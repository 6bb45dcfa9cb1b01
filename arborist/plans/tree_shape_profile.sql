-- Paths and concepts at each depth of each top-level tree.
SELECT split_part(hcd, '.', 1) AS top, CAST(len(string_split(hcd, '.')) AS INTEGER) AS depth, count(DISTINCT hcd) AS paths, count(DISTINCT cui) AS concepts
FROM (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL) p GROUP BY 1, 2
