-- tasks without an answer by their due time, all of which have passed
WITH cells AS (
    SELECT lead_id, salesperson, 'LC1' AS step, stage1_planned_at AS due_at, stage1_actual_at AS answered_at FROM funnel WHERE lead_id IS NOT NULL
    UNION ALL SELECT lead_id, salesperson, 'LC2', stage2_planned_at, stage2_actual_at FROM funnel WHERE lead_id IS NOT NULL
    UNION ALL SELECT lead_id, salesperson, 'LC3', stage3_planned_at, stage3_actual_at FROM funnel WHERE lead_id IS NOT NULL
    UNION ALL SELECT lead_id, salesperson, 'LC4', stage4_planned_at, stage4_actual_at FROM funnel WHERE lead_id IS NOT NULL
),
answers AS (
    SELECT lead_id, step, answered_at FROM cells
    UNION ALL SELECT lead_id, step, responded_at FROM responses WHERE step IN ('LC1', 'LC3', 'LC4')
    UNION ALL SELECT lead_id, 'LC2', responded_at FROM stage2_responses
)
SELECT DISTINCT lead_id, step, due_at, salesperson FROM cells t
WHERE due_at IS NOT NULL AND NOT EXISTS (SELECT 1 FROM answers a WHERE a.lead_id = t.lead_id AND a.step = t.step AND a.answered_at <= t.due_at)
