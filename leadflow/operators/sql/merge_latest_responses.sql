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
cand AS (SELECT lead_id, step, responded_at, status, reason FROM ranked WHERE rn = 1),
merged AS (
    SELECT s.lead_id, s.step,
           CASE WHEN upd THEN c_t ELSE s.responded_at END AS responded_at,
           CASE WHEN upd THEN c_s ELSE s.status END AS status,
           CASE WHEN upd THEN c_r ELSE s.reason END AS reason
    FROM (
        SELECT s.*, c.responded_at AS c_t, c.status AS c_s, c.reason AS c_r,
               c.lead_id IS NOT NULL AND (
                   coalesce(s.responded_at < c.responded_at, false)
                   OR coalesce(s.status <> c.status, false)
                   OR coalesce(s.reason, '') <> coalesce(c.reason, '')) AS upd
        FROM latest_responses s
        LEFT JOIN cand c ON s.lead_id = c.lead_id AND s.step = c.step
    ) s
    UNION ALL
    SELECT c.* FROM cand c
    WHERE NOT EXISTS (SELECT 1 FROM latest_responses s WHERE s.lead_id = c.lead_id AND s.step = c.step)
)
SELECT * FROM merged
