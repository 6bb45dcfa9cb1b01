-- Normalised name to the concepts, vocabularies and codes that carry it.
WITH n AS (SELECT *, trim(regexp_replace(lower(nfc_normalize(str)), '\s+', ' ', 'g')) AS name FROM atoms WHERE str IS NOT NULL)
SELECT name, cui, sab, count(DISTINCT atom_id) AS atoms, list_sort(coalesce(list(DISTINCT code) FILTER (WHERE code IS NOT NULL), [])) AS codes
FROM n WHERE name <> '' GROUP BY name, cui, sab
