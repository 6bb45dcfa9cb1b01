-- One display name per concept by name-kind priority.
SELECT cui, name, tty, code FROM (
  SELECT cui, str AS name, tty, code, row_number() OVER (PARTITION BY cui ORDER BY
    CASE tty WHEN 'MH' THEN 1 WHEN 'PEP' THEN 2 WHEN 'ET' THEN 3 WHEN 'NM' THEN 4 ELSE 99 END, str, atom_id) AS rn
  FROM atoms WHERE sab = 'MSH' AND str IS NOT NULL) WHERE rn = 1
