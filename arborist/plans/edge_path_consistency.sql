-- Parent edges and path steps that do not agree.
WITH p AS (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL),
steps AS (SELECT DISTINCT c.cui AS child_cui, q.cui AS parent_cui FROM p c JOIN p q
  ON len(string_split(c.hcd, '.')) >= 2 AND array_to_string(list_slice(string_split(c.hcd, '.'), 1, len(string_split(c.hcd, '.')) - 1), '.') = q.hcd),
edges AS (SELECT DISTINCT cui1 AS child_cui, cui2 AS parent_cui FROM relations WHERE sab = 'MSH' AND rel = 'PAR' AND cui1 IS NOT NULL AND cui2 IS NOT NULL
  AND cui1 IN (SELECT cui FROM p) AND cui2 IN (SELECT cui FROM p))
SELECT child_cui, parent_cui, 'edge_without_path' AS finding FROM (SELECT * FROM edges EXCEPT SELECT * FROM steps)
UNION ALL
SELECT child_cui, parent_cui, 'path_without_edge' FROM (SELECT * FROM steps EXCEPT SELECT * FROM edges)
