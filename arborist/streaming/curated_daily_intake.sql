-- Curated submissions per UTC day: distinct rows, codes and parent codes.
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch(submitted_at) / 86400) AS INTEGER) AS DATE) AS day,
       count(DISTINCT (childdui, suppterm, parentdui, parentterm, rationale, submitted_at)) AS row_count,
       count(DISTINCT childdui) AS codes,
       count(DISTINCT parentdui) AS parents
FROM extensions GROUP BY 1
