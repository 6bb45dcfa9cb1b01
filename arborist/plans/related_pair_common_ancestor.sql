-- Deepest shared whole-segment path prefix of each related concept pair.
WITH p AS (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL),
pairs AS (SELECT DISTINCT cui1, cui2 FROM relations WHERE rel = 'RO' AND cui1 IS NOT NULL AND cui2 IS NOT NULL AND cui1 <> cui2
  AND cui1 IN (SELECT cui FROM p) AND cui2 IN (SELECT cui FROM p)),
pre AS (SELECT DISTINCT cui, array_to_string(list_slice(string_split(hcd, '.'), 1, d), '.') AS prefix, d FROM (
  SELECT cui, hcd, unnest(generate_series(1, len(string_split(hcd, '.')))) AS d FROM p)),
shared AS (SELECT x.cui1, x.cui2, a.prefix, a.d FROM pairs x JOIN pre a ON a.cui = x.cui1 JOIN pre b ON b.cui = x.cui2 AND b.prefix = a.prefix),
best AS (SELECT cui1, cui2, max(d) AS depth FROM shared GROUP BY cui1, cui2),
pick AS (SELECT s.cui1, s.cui2, min(s.prefix) AS common_path, s.d AS depth FROM shared s JOIN best b ON s.cui1 = b.cui1 AND s.cui2 = b.cui2 AND s.d = b.depth GROUP BY s.cui1, s.cui2, s.d)
SELECT x.cui1, x.cui2, k.common_path, CAST(coalesce(k.depth, 0) AS INTEGER) AS depth FROM pairs x LEFT JOIN pick k ON x.cui1 = k.cui1 AND x.cui2 = k.cui2
