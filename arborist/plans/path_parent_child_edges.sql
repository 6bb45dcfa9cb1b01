-- Direct parent-child adjacency derived from the dotted paths.
WITH p AS (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL), c AS (
  SELECT cui, hcd, array_to_string(list_slice(string_split(hcd, '.'), 1, len(string_split(hcd, '.')) - 1), '.') AS parent FROM p WHERE len(string_split(hcd, '.')) >= 2)
SELECT DISTINCT q.cui AS parent_cui, q.hcd AS parent_treenum, c.cui AS child_cui, c.hcd AS child_treenum
FROM c JOIN p q ON c.parent = q.hcd
