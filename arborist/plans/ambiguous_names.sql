-- Normalised thesaurus names carried by two or more concepts.
WITH n AS (SELECT DISTINCT name, cui FROM (SELECT *, trim(regexp_replace(lower(nfc_normalize(str)), '\s+', ' ', 'g')) AS name FROM atoms WHERE sab = 'MSH' AND str IS NOT NULL) WHERE name <> '')
SELECT name, count(*) AS concepts, list_sort(list(cui)) AS cuis FROM n GROUP BY name HAVING count(*) >= 2
