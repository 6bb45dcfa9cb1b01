-- Rows, distinct pairs and busiest target per vocabulary, kind and label.
WITH t AS (SELECT sab, rel, rela, cui2, count(*) AS n FROM relations WHERE cui2 IS NOT NULL GROUP BY ALL),
best AS (SELECT sab, rel, rela, min(cui2) AS top_target, max(n) AS top_target_rows FROM (
  SELECT t.*, max(n) OVER (PARTITION BY sab, rel, rela) AS mx FROM t) WHERE n = mx GROUP BY ALL),
g AS (SELECT sab, rel, rela, count(*) AS row_count, count(DISTINCT (cui1, cui2)) FILTER (WHERE cui1 IS NOT NULL AND cui2 IS NOT NULL) AS distinct_pairs FROM relations GROUP BY ALL)
SELECT g.sab, g.rel, g.rela, g.row_count, g.distinct_pairs, b.top_target, CAST(b.top_target_rows AS BIGINT) AS top_target_rows
FROM g LEFT JOIN best b ON g.sab IS NOT DISTINCT FROM b.sab AND g.rel IS NOT DISTINCT FROM b.rel AND g.rela IS NOT DISTINCT FROM b.rela
