-- Relation rows whose ends are missing or name no known concept.
WITH k AS (SELECT DISTINCT cui FROM atoms), r AS (SELECT DISTINCT rel_id, cui1, cui2, sab, rel FROM relations),
f AS (SELECT r.*, CASE WHEN cui1 IS NULL THEN 'null_cui1' WHEN cui2 IS NULL THEN 'null_cui2'
  WHEN cui1 NOT IN (SELECT cui FROM k) THEN 'unknown_cui1' WHEN cui2 NOT IN (SELECT cui FROM k) THEN 'unknown_cui2' END AS problem FROM r)
SELECT * FROM f WHERE problem IS NOT NULL
