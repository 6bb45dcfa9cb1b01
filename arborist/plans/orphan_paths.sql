-- Paths whose immediate parent path belongs to no concept.
WITH p AS (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL), c AS (
  SELECT cui, hcd, array_to_string(list_slice(string_split(hcd, '.'), 1, len(string_split(hcd, '.')) - 1), '.') AS missing_prefix FROM p WHERE len(string_split(hcd, '.')) >= 2)
SELECT cui, hcd, missing_prefix FROM c WHERE missing_prefix NOT IN (SELECT hcd FROM p)
