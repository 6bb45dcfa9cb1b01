-- Connected components of the undirected supplemental mapping graph: each concept
-- with the smallest concept id of its component and the component's size.
-- Labels spread by keyed recursion: a row is re-emitted only when a neighbour
-- offers a smaller label, so the recursion ends once no label can shrink.
WITH RECURSIVE edges AS (
  SELECT cui1 AS src, cui2 AS dst FROM relations
  WHERE rela IN ('mapped_from', 'mapped_to') AND cui1 IS NOT NULL AND cui2 IS NOT NULL AND cui1 <> cui2
  UNION
  SELECT cui2 AS src, cui1 AS dst FROM relations
  WHERE rela IN ('mapped_from', 'mapped_to') AND cui1 IS NOT NULL AND cui2 IS NOT NULL AND cui1 <> cui2
), labels(cui, label) USING KEY (cui) AS (
  SELECT src, least(src, min(dst)) FROM edges GROUP BY src
  UNION
  SELECT e.dst, min(w.label)
  FROM labels w
  JOIN edges e ON e.src = w.cui
  JOIN recurring.labels cur ON cur.cui = e.dst
  GROUP BY e.dst
  HAVING min(w.label) < min(cur.label)
)
SELECT cui, label AS component, count(*) OVER (PARTITION BY label) AS size FROM labels
