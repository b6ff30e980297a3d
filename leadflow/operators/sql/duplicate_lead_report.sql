SELECT lead_id, created_at, sum(n) AS copies, count(*) AS versions
FROM (SELECT *, count(*) AS n FROM leads WHERE lead_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
GROUP BY lead_id, created_at
HAVING sum(n) > 1
