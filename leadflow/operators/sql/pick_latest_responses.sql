WITH valid AS (
    SELECT lead_id, step, responded_at, status, reason FROM responses WHERE step IN ('LC1', 'LC3', 'LC4')
    UNION ALL
    SELECT lead_id, 'LC2' AS step, responded_at, status, reason FROM stage2_responses
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY lead_id, step
        ORDER BY responded_at DESC NULLS LAST, status DESC NULLS LAST, reason DESC NULLS LAST) AS rn
    FROM valid
),
cand AS (SELECT lead_id, step, responded_at, status, reason FROM ranked WHERE rn = 1)
SELECT * FROM cand
