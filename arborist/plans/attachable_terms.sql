-- Supplemental and curated terms waiting for a parent, tagged by origin.
SELECT child_dui, parent_dui, tty, term, 'SUPP' AS termtype FROM (
SELECT DISTINCT c.code AS child_dui, pa.code AS parent_dui, c.tty AS tty, c.str AS term
FROM relations r
JOIN atoms c ON r.cui1 = c.cui
JOIN atoms pa ON r.cui2 = pa.cui
WHERE r.rela = 'mapped_from'
  AND c.sab = 'MSH' AND c.tty = 'NM' AND pa.sab = 'MSH'
  AND r.cui2 IN (SELECT cui FROM positions WHERE sab = 'MSH' AND (starts_with(hcd, 'M01.955') OR starts_with(hcd, 'C') OR starts_with(hcd, 'F03')))
) s
UNION ALL
SELECT CAST(childdui AS VARCHAR), CAST(parentdui AS VARCHAR), CAST(NULL AS VARCHAR), CAST(suppterm AS VARCHAR), 'CUSTOM'
FROM extensions
