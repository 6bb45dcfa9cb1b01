-- Paths and shallowest and deepest position of each concept.
WITH p AS (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL)
SELECT cui, count(*) AS paths, CAST(min(len(string_split(hcd, '.'))) AS INTEGER) AS min_depth, CAST(max(len(string_split(hcd, '.'))) AS INTEGER) AS max_depth FROM p GROUP BY cui
