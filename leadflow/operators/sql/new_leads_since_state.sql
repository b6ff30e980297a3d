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
SELECT *, 'partner_leads' AS target FROM new_partner
UNION ALL
SELECT *, 'funnel' AS target FROM new_funnel
