-- Curated terms per declared parent and whether it is a heading.
WITH r AS (SELECT DISTINCT * FROM extensions WHERE parentdui IS NOT NULL),
p AS (SELECT upper(trim(parentdui, ' '||chr(9)||chr(10)||chr(13))) AS parent, childdui FROM r)
SELECT parent, count(DISTINCT childdui) AS terms, parent IN (SELECT code FROM atoms WHERE sab = 'MSH' AND tty = 'MH' AND code IS NOT NULL) AS known
FROM p WHERE parent <> '' GROUP BY parent
