WITH newest_answers AS (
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
), cells AS (
    SELECT lead_id, created_at, unnest([
        {'stage': 1, 'status': stage1_status, 'at': stage1_actual_at}, {'stage': 2, 'status': stage2_status, 'at': stage2_actual_at},
        {'stage': 3, 'status': stage3_status, 'at': stage3_actual_at}, {'stage': 4, 'status': stage4_status, 'at': stage4_actual_at}]) AS c
    FROM funnel
)
SELECT f.lead_id, f.created_at, c.stage, c.status AS stored_status, c.at AS stored_at, n.status AS newest_status, n.responded_at AS newest_at
FROM cells f JOIN newest_answers n ON n.lead_id = f.lead_id AND n.step = 'LC' || c.stage
WHERE c.at IS NOT NULL AND c.status IS DISTINCT FROM n.status
