-- Parent edges without their child edge, and the reverse.
WITH e AS (SELECT DISTINCT cui1, cui2, rel FROM relations WHERE sab = 'MSH' AND cui1 IS NOT NULL AND cui2 IS NOT NULL AND rel IN ('PAR', 'CHD'))
SELECT cui1, cui2, rel, CASE rel WHEN 'PAR' THEN 'CHD' ELSE 'PAR' END AS missing FROM e x
WHERE NOT EXISTS (SELECT 1 FROM e y WHERE y.cui1 = x.cui2 AND y.cui2 = x.cui1 AND y.rel = CASE x.rel WHEN 'PAR' THEN 'CHD' ELSE 'PAR' END)
