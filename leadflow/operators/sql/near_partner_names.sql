SELECT l.company, p.company AS partner, count(*) AS rows
FROM leads l
JOIN (SELECT DISTINCT company FROM partners) p ON lower(trim(l.company, ' ')) = lower(trim(p.company, ' '))
WHERE l.company IS NOT NULL AND l.company NOT IN (SELECT company FROM partners)
GROUP BY l.company, p.company
