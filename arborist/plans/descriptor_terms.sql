-- Each main-heading name with every one of its in-scope paths.
SELECT DISTINCT a.code AS dui, a.str AS term, p.hcd AS treenum
FROM positions p
JOIN atoms a ON p.cui = a.cui
WHERE p.sab = 'MSH' AND a.sab = 'MSH' AND a.tty = 'MH'
  AND (starts_with(p.hcd, 'M01.955') OR starts_with(p.hcd, 'C') OR starts_with(p.hcd, 'F03'))
