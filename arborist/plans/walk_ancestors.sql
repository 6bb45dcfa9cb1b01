-- Edges reached by walking PAR and RB edges up from the hot concept.
WITH RECURSIVE edges AS (
  SELECT DISTINCT cui1, cui2 FROM relations WHERE sab = 'MSH' AND rel IN ('PAR', 'RB') AND cui1 IS NOT NULL AND cui2 IS NOT NULL
), walk(child_cui, parent_cui, level) AS (
  SELECT cui1, cui2, 1 FROM edges WHERE cui1 = 'C0000301'
  UNION
  SELECT e.cui1, e.cui2, w.level + 1 FROM walk w JOIN edges e ON e.cui1 = w.parent_cui WHERE w.level <= 100
)
SELECT child_cui, parent_cui, CAST(level AS INTEGER) AS level FROM walk
