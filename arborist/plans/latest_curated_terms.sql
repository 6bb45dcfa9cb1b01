-- Latest submission per curated term code.
SELECT childdui, suppterm, parentdui, parentterm, rationale, submitted_at FROM (
  SELECT *, row_number() OVER (PARTITION BY childdui ORDER BY submitted_at DESC NULLS LAST, suppterm DESC NULLS LAST,
    parentdui DESC NULLS LAST, parentterm DESC NULLS LAST, rationale DESC NULLS LAST) AS rn
  FROM extensions WHERE childdui IS NOT NULL) WHERE rn = 1
