-- Concepts placed under more than one top-level tree.
WITH t AS (SELECT DISTINCT cui, split_part(hcd, '.', 1) AS top FROM (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL))
SELECT cui, list_sort(list(top)) AS tops, CAST(count(*) AS INTEGER) AS branches FROM t GROUP BY cui HAVING count(*) >= 2
