WITH valid AS (
    SELECT lead_id, step, responded_at, status, reason FROM responses WHERE step IN ('LC1', 'LC3', 'LC4')
    UNION ALL
    SELECT lead_id, 'LC2' AS step, responded_at, status, reason FROM stage2_responses
)
SELECT lead_id, step, count(*) AS answers, min(responded_at) AS first_at, max(responded_at) AS last_at
FROM valid
GROUP BY lead_id, step
