-- Supplemental concepts mapped to more than one heading.
WITH r AS (SELECT DISTINCT cui1, cui2 FROM relations WHERE rela = 'mapped_from' AND cui1 IS NOT NULL AND cui2 IS NOT NULL)
SELECT cui1 AS cui, list_sort(list(cui2)) AS headings, CAST(count(*) AS INTEGER) AS mappings FROM r GROUP BY cui1 HAVING count(*) >= 2
