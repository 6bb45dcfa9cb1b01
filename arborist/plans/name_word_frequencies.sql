-- Word occurrences in thesaurus names and concepts using each word.
WITH a AS (SELECT DISTINCT ON (atom_id) atom_id, cui, str FROM atoms WHERE sab = 'MSH' AND str IS NOT NULL),
w AS (SELECT cui, unnest(list_filter(regexp_split_to_array(lower(nfc_normalize(str)), '[^\p{L}\p{Nd}]+'), lambda x: x <> '')) AS word FROM a)
SELECT word, count(*) AS occurrences, count(DISTINCT cui) AS concepts FROM w GROUP BY word
