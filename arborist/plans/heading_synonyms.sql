-- Every heading code with the distinct normalised names that point to it.
WITH n AS (SELECT code, cui, name FROM (SELECT *, trim(regexp_replace(lower(nfc_normalize(str)), '\s+', ' ', 'g')) AS name FROM atoms WHERE sab = 'MSH' AND str IS NOT NULL) WHERE code IS NOT NULL AND starts_with(code, 'D') AND name <> '')
SELECT code, list_sort(list(DISTINCT name)) AS synonyms, count(DISTINCT cui) AS concepts FROM n GROUP BY code
