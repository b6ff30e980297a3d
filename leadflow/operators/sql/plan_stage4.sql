WITH hol AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL),
pool4 AS (SELECT lead_id, lead_type,
                    CASE WHEN lead_type = 'CRR-NG' THEN created_at ELSE stage3_actual_at END AS anchor
             FROM funnel WHERE lead_id IS NOT NULL AND stage4_planned_at IS NULL),
cand4 AS (
    SELECT p.*, CAST(p.anchor AS DATE) + CAST(g.n AS INTEGER) AS d
    FROM pool4 p, generate_series(1, 30) g(n)
    WHERE p.anchor IS NOT NULL
),
work4 AS (SELECT * FROM cand4 WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday FROM hol)),
grp4 AS (SELECT lead_id, lead_type, min(d) AS d FROM work4 GROUP BY lead_id, lead_type),
day4 AS (SELECT lead_id, min(d) AS d, count(*) AS n FROM grp4 GROUP BY lead_id)
SELECT f.lead_id, f.created_at, f.company, f.contact_name, f.phone, f.email, f.product, f.description, f.region, f.lead_type, f.source, f.coordinator, f.salesperson, f.country, f.city, f.state, f.industry, f.customer_type, f.stage1_planned_at, f.stage1_actual_at, f.stage1_status, f.stage1_reason, f.stage2_planned_at, f.stage2_actual_at, f.stage2_status, f.stage2_reason, f.stage3_planned_at, f.stage3_actual_at, f.stage3_status, f.stage3_reason, CAST(CASE WHEN f.lead_id IS NOT NULL AND f.stage4_planned_at IS NULL AND x.d IS NOT NULL THEN (
              CASE WHEN x.n > 1 THEN error('stage-4 plans of several lead types')
                   WHEN f.lead_type = 'CRR-NG' AND f.stage3_status IS NULL THEN (CAST(x.d AS TIMESTAMP) + hour(f.created_at) * INTERVAL 1 HOUR + minute(f.created_at) * INTERVAL 1 MINUTE)
                   WHEN f.lead_type IN ('NBD-IN', 'NBD-OUT', 'NBD-CRR-IN', 'NBD-CRR-OUT') AND f.stage3_status = 'Qualified'
                   THEN (CAST(x.d AS TIMESTAMP) + hour(f.stage3_actual_at) * INTERVAL 1 HOUR + minute(f.stage3_actual_at) * INTERVAL 1 MINUTE) END)
         ELSE f.stage4_planned_at END AS TIMESTAMP) AS stage4_planned_at, f.stage4_actual_at, f.stage4_status, f.stage4_reason, f.final_status
FROM funnel f
LEFT JOIN day4 x ON f.lead_id = x.lead_id
