-- Supplemental concepts mapped onto each heading.
WITH r AS (SELECT DISTINCT cui1, cui2, sab, rel FROM relations WHERE rela = 'mapped_from' AND cui1 IS NOT NULL AND cui2 IS NOT NULL)
SELECT cui2 AS cui, count(DISTINCT cui1) AS supplements, count(*) AS edges FROM r GROUP BY cui2
