-- Concepts whose names use the same set of words.
WITH k AS (SELECT DISTINCT cui, array_to_string(list_sort(list_distinct(list_filter(regexp_split_to_array(lower(nfc_normalize(str)), '[^\p{L}\p{Nd}]+'), lambda x: x <> ''))), ' ') AS name_key FROM atoms WHERE sab = 'MSH' AND str IS NOT NULL)
SELECT name_key, count(*) AS concepts, list_sort(list(cui)) AS cuis FROM k WHERE name_key <> '' GROUP BY name_key HAVING count(*) >= 2
