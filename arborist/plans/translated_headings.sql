-- Each main heading with its names in other languages.
SELECT DISTINCT h.code AS dui, h.str AS heading, t.lat, t.str AS name
FROM atoms h JOIN atoms t ON h.cui = t.cui
WHERE h.sab = 'MSH' AND h.tty = 'MH' AND h.code IS NOT NULL AND h.str IS NOT NULL AND t.lat <> 'ENG' AND t.str IS NOT NULL
