-- Size and completeness per vocabulary and name kind.
SELECT sab, tty, count(DISTINCT atom_id) AS atoms, count(DISTINCT cui) AS concepts, count(DISTINCT code) AS codes,
  count(DISTINCT CASE WHEN str IS NULL THEN atom_id END) AS null_names
FROM atoms GROUP BY sab, tty
