-- Each distinct curated row with the first failing check.
WITH r AS (SELECT DISTINCT childdui, suppterm, parentdui, parentterm, rationale, submitted_at FROM extensions),
k AS (SELECT DISTINCT code FROM atoms WHERE sab = 'MSH' AND tty = 'MH' AND code IS NOT NULL)
SELECT r.*, CASE WHEN childdui IS NULL OR trim(childdui, ' '||chr(9)||chr(10)||chr(13)) = '' THEN 'missing_code'
  WHEN suppterm IS NULL OR trim(suppterm, ' '||chr(9)||chr(10)||chr(13)) = '' THEN 'missing_name'
  WHEN parentdui IS NULL OR trim(parentdui, ' '||chr(9)||chr(10)||chr(13)) = '' THEN 'missing_parent'
  WHEN parentdui NOT IN (SELECT code FROM k) THEN 'unknown_parent' END AS problem FROM r
