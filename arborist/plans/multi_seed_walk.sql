-- The descendant walk from every category heading, tagged by seed.
WITH RECURSIVE edges AS (
  SELECT DISTINCT cui1, cui2 FROM relations WHERE sab = 'MSH' AND rel IN ('PAR', 'RB') AND cui1 IS NOT NULL AND cui2 IS NOT NULL
), seeds AS (SELECT DISTINCT cui AS seed FROM atoms WHERE sab = 'MSH' AND tty = 'HT'),
walk(seed, parent_cui, child_cui, level) AS (
  SELECT DISTINCT r.cui1, r.cui2, r.cui1, 1 FROM relations r JOIN seeds s ON r.cui1 = s.seed
  WHERE r.sab = 'MSH' AND r.rel = 'PAR'
  UNION
  SELECT w.seed, e.cui2, e.cui1, w.level + 1 FROM walk w JOIN edges e ON e.cui2 = w.child_cui WHERE w.level <= 100
)
SELECT seed, parent_cui, child_cui, CAST(level AS INTEGER) AS level FROM walk
