-- Codes carried by several concepts.
SELECT code, list_sort(list(DISTINCT cui)) AS cuis, CAST(count(DISTINCT cui) AS INTEGER) AS concepts,
  list_sort(coalesce(list(DISTINCT tty) FILTER (WHERE tty IS NOT NULL), [])) AS ttys
FROM atoms WHERE sab = 'MSH' AND code IS NOT NULL GROUP BY code HAVING count(DISTINCT cui) >= 2
