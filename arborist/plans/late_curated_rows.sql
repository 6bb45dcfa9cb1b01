-- Curated rows filed earlier than a term with a smaller code.
WITH p AS (SELECT DISTINCT childdui, submitted_at FROM extensions WHERE childdui IS NOT NULL),
m AS (SELECT x.childdui, x.submitted_at, (SELECT max(y.submitted_at) FROM p y WHERE y.childdui < x.childdui) AS prior FROM p x)
SELECT childdui, submitted_at, CAST((epoch_us(prior) - epoch_us(submitted_at)) // 1000000 AS BIGINT) AS lag_seconds FROM m WHERE prior > submitted_at
