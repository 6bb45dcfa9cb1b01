-- Concepts and paths in the subtree rooted at C04.
SELECT DISTINCT cui, hcd, CAST(len(string_split(hcd, '.')) - 1 AS INTEGER) AS depth
FROM positions WHERE sab = 'MSH' AND (hcd = 'C04' OR starts_with(hcd, 'C04.'))
