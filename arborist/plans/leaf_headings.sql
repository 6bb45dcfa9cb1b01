-- Main headings with nothing below them in the tree.
WITH p AS (SELECT DISTINCT cui, hcd FROM positions WHERE sab = 'MSH' AND hcd IS NOT NULL), h AS (SELECT DISTINCT p.cui, p.hcd FROM p WHERE p.cui IN (SELECT cui FROM atoms WHERE sab = 'MSH' AND tty = 'MH'))
SELECT cui, count(*) AS paths FROM h
WHERE cui NOT IN (SELECT h2.cui FROM h h2 WHERE EXISTS (SELECT 1 FROM p q WHERE starts_with(q.hcd, h2.hcd || '.')))
GROUP BY cui
