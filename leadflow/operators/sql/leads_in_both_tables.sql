WITH p AS (SELECT lead_id, created_at, min(company) AS partner_company FROM partner_leads
           WHERE lead_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL),
f AS (SELECT lead_id, created_at, min(company) AS funnel_company FROM funnel
      WHERE lead_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
SELECT p.lead_id, p.created_at, p.partner_company, f.funnel_company
FROM p JOIN f ON p.lead_id = f.lead_id AND p.created_at = f.created_at
