WITH valid AS (
    SELECT lead_id, step, responded_at, status, reason FROM responses WHERE step IN ('LC1', 'LC3', 'LC4')
    UNION ALL
    SELECT lead_id, 'LC2' AS step, responded_at, status, reason FROM stage2_responses
),
cap AS (SELECT lead_id, min(created_at) AS captured_at FROM leads WHERE lead_id IS NOT NULL AND created_at IS NOT NULL GROUP BY lead_id)
SELECT v.lead_id, v.step, v.responded_at, c.captured_at, epoch_us(c.captured_at - v.responded_at) / 3600000000.0 AS hours_early
FROM valid v JOIN cap c ON v.lead_id = c.lead_id
WHERE v.responded_at < c.captured_at
