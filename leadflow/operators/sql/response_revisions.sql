WITH valid AS (
    SELECT lead_id, step, responded_at, status, reason FROM responses WHERE step IN ('LC1', 'LC3', 'LC4')
    UNION ALL
    SELECT lead_id, 'LC2' AS step, responded_at, status, reason FROM stage2_responses
)
SELECT lead_id, step, count(*) AS answers, count(DISTINCT status) AS statuses, count(DISTINCT status) > 1 AS changed
FROM valid
WHERE lead_id IS NOT NULL
GROUP BY lead_id, step
HAVING count(*) >= 2
