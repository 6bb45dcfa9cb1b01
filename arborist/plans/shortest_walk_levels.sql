-- First level and number of levels at which each walked concept is reached.
WITH RECURSIVE edges AS (
  SELECT DISTINCT cui1, cui2 FROM relations
  WHERE sab = 'MSH' AND rel IN ('PAR', 'RB') AND cui1 IS NOT NULL AND cui2 IS NOT NULL
), walk(parent_cui, child_cui, level) AS (
  SELECT DISTINCT cui2, cui1, 1 FROM relations
  WHERE sab = 'MSH' AND rel = 'PAR' AND cui1 = 'C0000102'
  UNION
  SELECT e.cui2, e.cui1, w.level + 1 FROM walk w JOIN edges e ON e.cui2 = w.child_cui
  WHERE w.level <= 100
)
SELECT child_cui AS cui, CAST(min(level) AS INTEGER) AS first_level, CAST(count(DISTINCT level) AS INTEGER) AS levels FROM walk GROUP BY child_cui
