WITH valid AS (
    SELECT lead_id, step, responded_at, status, reason FROM responses WHERE step IN ('LC1', 'LC3', 'LC4')
    UNION ALL
    SELECT lead_id, 'LC2' AS step, responded_at, status, reason FROM stage2_responses
)
SELECT lead_id,
       row_number() OVER (PARTITION BY lead_id ORDER BY responded_at ASC NULLS LAST, step ASC NULLS LAST,
                          status ASC NULLS LAST, reason ASC NULLS LAST) AS seq,
       step, responded_at, status, reason
FROM valid
WHERE lead_id IS NOT NULL
