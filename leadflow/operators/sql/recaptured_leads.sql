SELECT lead_id, count(DISTINCT created_at) AS captures, min(created_at) AS first_at, max(created_at) AS last_at
FROM leads
WHERE lead_id IS NOT NULL AND created_at IS NOT NULL
GROUP BY lead_id
HAVING count(DISTINCT created_at) >= 2
