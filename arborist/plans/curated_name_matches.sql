-- Curated terms whose normalised name equals a thesaurus name.
WITH e AS (SELECT childdui, trim(regexp_replace(lower(nfc_normalize(suppterm)), '\s+', ' ', 'g')) AS name FROM extensions WHERE suppterm IS NOT NULL),
a AS (SELECT cui, code, name FROM (SELECT *, trim(regexp_replace(lower(nfc_normalize(str)), '\s+', ' ', 'g')) AS name FROM atoms WHERE sab = 'MSH' AND str IS NOT NULL))
SELECT DISTINCT e.childdui, a.cui, a.code FROM e JOIN a ON e.name = a.name WHERE e.name <> ''
