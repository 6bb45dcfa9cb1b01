-- Concepts on a directed cycle of parent or broader edges.
WITH RECURSIVE edges AS (
  SELECT DISTINCT cui1, cui2 FROM relations WHERE sab = 'MSH' AND rel IN ('PAR', 'RB') AND cui1 IS NOT NULL AND cui2 IS NOT NULL
), reach(src, dst) AS (
  SELECT cui1, cui2 FROM edges
  UNION
  SELECT r.src, e.cui2 FROM reach r JOIN edges e ON e.cui1 = r.dst
)
SELECT DISTINCT src AS cui FROM reach WHERE src = dst
