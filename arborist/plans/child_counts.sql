-- Number of direct child paths of every path that has any.
WITH h AS (SELECT DISTINCT hcd FROM (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL) p), c AS (
  SELECT array_to_string(list_slice(string_split(hcd, '.'), 1, len(string_split(hcd, '.')) - 1), '.') AS parent FROM h WHERE len(string_split(hcd, '.')) >= 2)
SELECT parent AS treenum, count(*) AS children FROM c WHERE parent IN (SELECT hcd FROM h) GROUP BY parent
