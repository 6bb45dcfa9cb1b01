-- Every proper ancestor path of every node, labelled with the headings at that path.
WITH d AS (
SELECT DISTINCT a.code AS dui, a.str AS term, p.hcd AS treenum
FROM positions p
JOIN atoms a ON p.cui = a.cui
WHERE p.sab = 'MSH' AND a.sab = 'MSH' AND a.tty = 'MH'
  AND (starts_with(p.hcd, 'M01.955') OR starts_with(p.hcd, 'C') OR starts_with(p.hcd, 'F03'))
), t AS (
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
), g AS (
SELECT t.child_dui AS dui, t.term AS term,
       d.treenum || '.' || CAST(row_number() OVER (
           PARTITION BY d.dui, d.term, d.treenum
           ORDER BY CASE WHEN t.termtype = 'SUPP' THEN 0 ELSE 1 END,
                    t.child_dui ASC NULLS LAST, t.term ASC NULLS LAST) AS VARCHAR) AS treenum,
       t.termtype AS termtype
FROM t JOIN d ON t.parent_dui = d.dui
), nodes AS (
SELECT dui, term, treenum, termtype FROM g
UNION ALL
SELECT dui, term, treenum, 'DESC' FROM d
), expanded AS (
SELECT dui, term, treenum, termtype,
       unnest(generate_series(1, len(string_split(treenum, '.')) - 1)) AS depth
FROM nodes WHERE treenum IS NOT NULL AND len(string_split(treenum, '.')) >= 2
), prefixed AS (
SELECT dui, term, treenum, termtype,
       array_to_string(list_slice(string_split(treenum, '.'), 1, depth), '.') AS parent_treenum
FROM expanded
)
SELECT x.dui AS target_dui, x.term AS term, x.treenum AS target_treenum, x.termtype AS termtype,
       x.parent_treenum AS parent_treenum, d.dui AS parent_dui, d.term AS parent_term
FROM prefixed x LEFT JOIN d ON x.parent_treenum = d.treenum
