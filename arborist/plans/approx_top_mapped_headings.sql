-- The 20 concepts receiving the most relation rows (exact counts).
SELECT cui2 AS cui, count(*) AS row_count FROM relations WHERE cui2 IS NOT NULL GROUP BY cui2 ORDER BY row_count DESC, cui LIMIT 20
