-- Total and distinct rows of each input table.
SELECT table_name, row_count, distinct_rows, row_count - distinct_rows AS repeated FROM (
SELECT 'atoms' AS table_name, (SELECT count(*) FROM atoms) AS row_count, (SELECT count(*) FROM (SELECT DISTINCT * FROM atoms)) AS distinct_rows
UNION ALL SELECT 'positions', (SELECT count(*) FROM positions), (SELECT count(*) FROM (SELECT DISTINCT * FROM positions))
UNION ALL SELECT 'relations', (SELECT count(*) FROM relations), (SELECT count(*) FROM (SELECT DISTINCT * FROM relations))
UNION ALL SELECT 'extensions', (SELECT count(*) FROM extensions), (SELECT count(*) FROM (SELECT DISTINCT * FROM extensions))
)
