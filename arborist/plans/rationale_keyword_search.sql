-- Curated codes whose rationale uses the word note.
WITH r AS (SELECT DISTINCT * FROM extensions WHERE childdui IS NOT NULL AND rationale IS NOT NULL),
h AS (SELECT childdui, len(list_filter(regexp_split_to_array(lower(nfc_normalize(rationale)), '[^\p{L}\p{Nd}]+'), lambda x: x = 'note')) AS hits FROM r)
SELECT childdui, CAST(sum(hits) AS BIGINT) AS hits FROM h WHERE hits > 0 GROUP BY childdui
