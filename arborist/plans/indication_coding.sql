-- Each disease term with the heading where a curator placed it, or that has its name.
WITH d AS (
SELECT DISTINCT a.code AS dui, p.hcd AS treenum
FROM positions p
JOIN atoms a ON p.cui = a.cui
WHERE p.sab = 'MSH' AND a.sab = 'MSH' AND a.tty = 'MH' AND a.code IS NOT NULL
  AND (starts_with(p.hcd, 'M01.955') OR starts_with(p.hcd, 'C') OR starts_with(p.hcd, 'F03'))
), n AS (
SELECT trim(regexp_replace(lower(nfc_normalize(str)), '\s+', ' ', 'g')) AS name, code,
       CASE tty WHEN 'MH' THEN 1 WHEN 'PEP' THEN 2 WHEN 'ET' THEN 3 WHEN 'NM' THEN 4 ELSE 99 END AS kind
FROM atoms WHERE sab = 'MSH' AND code IN (SELECT dui FROM d)
), best AS (
SELECT name, code FROM n WHERE name <> ''
QUALIFY row_number() OVER (PARTITION BY name ORDER BY kind, code) = 1
), i AS (
SELECT DISTINCT indication_id, trial_id, parentdui, trim(regexp_replace(lower(nfc_normalize(term)), '\s+', ' ', 'g')) AS name
FROM indications
), coded AS (
SELECT i.indication_id, i.trial_id,
       CASE WHEN i.parentdui IN (SELECT dui FROM d) THEN i.parentdui ELSE best.code END AS dui,
       CASE WHEN i.parentdui IN (SELECT dui FROM d) THEN 'placed' WHEN best.code IS NOT NULL THEN 'name' END AS source
FROM i LEFT JOIN best ON i.name = best.name
)
SELECT indication_id, trial_id, dui, source FROM coded
