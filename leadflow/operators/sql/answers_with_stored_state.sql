-- the last version stored before each answer, by an as-of join
WITH answers AS (
    SELECT lead_id, step, responded_at, status, reason FROM responses WHERE step IN ('LC1', 'LC3', 'LC4')
    UNION ALL SELECT lead_id, 'LC2', responded_at, status, reason FROM stage2_responses
),
versions AS (
    SELECT * FROM latest_versions
    QUALIFY row_number() OVER (PARTITION BY lead_id, step, stored_at
                               ORDER BY responded_at DESC NULLS LAST, status DESC NULLS LAST, reason DESC NULLS LAST, run_id DESC NULLS LAST) = 1
)
SELECT a.*, v.run_id AS stored_run_id, v.responded_at AS stored_responded_at, v.status AS stored_status, v.reason AS stored_reason
FROM (SELECT * FROM answers WHERE lead_id IS NOT NULL AND responded_at IS NOT NULL) a
ASOF LEFT JOIN versions v ON a.lead_id = v.lead_id AND a.step = v.step AND a.responded_at > v.stored_at
