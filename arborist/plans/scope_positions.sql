-- Distinct in-scope thesaurus positions (wide scope).
SELECT DISTINCT cui, hcd
FROM positions
WHERE sab = 'MSH' AND (starts_with(hcd, 'M01.955') OR starts_with(hcd, 'C') OR starts_with(hcd, 'F03'))
