-- Generated zero-padded paths of supplemental concepts under their heading's paths.
SELECT cui1 AS cui, code AS dui, str AS term,
       hcd || '.' || printf('%03d', row_number() OVER (
           PARTITION BY hcd
           ORDER BY cui1 ASC NULLS LAST, cui2 ASC NULLS LAST, str ASC NULLS LAST, code ASC NULLS LAST)) AS treenum
FROM (
  SELECT DISTINCT r.cui1, r.cui2, a.code, a.str, p.hcd
  FROM relations r
  JOIN atoms a ON r.cui1 = a.cui
  JOIN positions p ON r.cui2 = p.cui
  WHERE r.rela = 'mapped_from' AND a.sab = 'MSH' AND a.tty = 'NM' AND p.sab = 'MSH'
    AND (starts_with(p.hcd, 'M01.955') OR starts_with(p.hcd, 'C'))
) pairs
