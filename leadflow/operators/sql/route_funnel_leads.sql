WITH p AS (SELECT DISTINCT company FROM partners),
d AS (SELECT DISTINCT * FROM leads WHERE created_at IS NOT NULL AND company IS NOT NULL),
new_partner AS (
    SELECT d.* FROM d WHERE company IN (SELECT company FROM p)
    AND NOT EXISTS (SELECT 1 FROM partner_leads t WHERE t.lead_id = d.lead_id AND t.created_at = d.created_at)
),
new_funnel AS (
    SELECT d.* FROM d WHERE company NOT IN (SELECT company FROM p)
    AND NOT EXISTS (SELECT 1 FROM funnel t WHERE t.lead_id = d.lead_id AND t.created_at = d.created_at)
)
SELECT * FROM funnel
UNION ALL
SELECT *, CAST(NULL AS TIMESTAMP) AS stage1_planned_at, CAST(NULL AS TIMESTAMP) AS stage1_actual_at, CAST(NULL AS VARCHAR) AS stage1_status, CAST(NULL AS VARCHAR) AS stage1_reason, CAST(NULL AS TIMESTAMP) AS stage2_planned_at, CAST(NULL AS TIMESTAMP) AS stage2_actual_at, CAST(NULL AS VARCHAR) AS stage2_status, CAST(NULL AS VARCHAR) AS stage2_reason, CAST(NULL AS TIMESTAMP) AS stage3_planned_at, CAST(NULL AS TIMESTAMP) AS stage3_actual_at, CAST(NULL AS VARCHAR) AS stage3_status, CAST(NULL AS VARCHAR) AS stage3_reason, CAST(NULL AS TIMESTAMP) AS stage4_planned_at, CAST(NULL AS TIMESTAMP) AS stage4_actual_at, CAST(NULL AS VARCHAR) AS stage4_status, CAST(NULL AS VARCHAR) AS stage4_reason, CAST(NULL AS VARCHAR) AS final_status FROM new_funnel
