-- Every ancestor of every concept along parent edges, with the fewest steps.
WITH RECURSIVE edges AS (
  SELECT DISTINCT cui1, cui2 FROM relations WHERE sab = 'MSH' AND rel = 'PAR' AND cui1 IS NOT NULL AND cui2 IS NOT NULL
), reach(cui, ancestor_cui, steps) AS (
  SELECT cui1, cui2, 1 FROM edges
  UNION
  SELECT r.cui, e.cui2, r.steps + 1 FROM reach r JOIN edges e ON e.cui1 = r.ancestor_cui WHERE r.steps < 200
)
SELECT cui, ancestor_cui, CAST(min(steps) AS INTEGER) AS steps FROM reach GROUP BY cui, ancestor_cui
