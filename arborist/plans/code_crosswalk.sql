-- Heading codes mapped to the codes other vocabularies give the same concept.
SELECT DISTINCT h.code AS dui, h.cui, o.sab AS other_sab, o.code AS other_code
FROM atoms h JOIN atoms o ON h.cui = o.cui
WHERE h.sab = 'MSH' AND h.tty = 'MH' AND h.code IS NOT NULL AND o.sab <> 'MSH' AND o.code IS NOT NULL
