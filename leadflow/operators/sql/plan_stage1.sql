WITH hol AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL),
pool1 AS (SELECT lead_id, created_at AS anchor FROM funnel
             WHERE lead_id IS NOT NULL AND lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NULL),
cand1 AS (
    SELECT p.*, CAST(p.anchor AS DATE) + CAST(g.n AS INTEGER) AS d
    FROM pool1 p, generate_series(1, 30) g(n)
    WHERE p.anchor IS NOT NULL
),
work1 AS (SELECT * FROM cand1 WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday FROM hol)),
day1 AS (SELECT lead_id, min(d) AS d FROM work1 GROUP BY lead_id)
SELECT f.lead_id, f.created_at, f.company, f.contact_name, f.phone, f.email, f.product, f.description, f.region, f.lead_type, f.source, f.coordinator, f.salesperson, f.country, f.city, f.state, f.industry, f.customer_type, CAST(CASE WHEN f.lead_id IS NOT NULL AND f.lead_type IN ('NBD-IN', 'NBD-OUT') AND f.stage1_planned_at IS NULL THEN (CAST(x.d AS TIMESTAMP) + hour(f.created_at) * INTERVAL 1 HOUR + minute(f.created_at) * INTERVAL 1 MINUTE) ELSE f.stage1_planned_at END AS TIMESTAMP) AS stage1_planned_at, f.stage1_actual_at, f.stage1_status, f.stage1_reason, f.stage2_planned_at, f.stage2_actual_at, f.stage2_status, f.stage2_reason, f.stage3_planned_at, f.stage3_actual_at, f.stage3_status, f.stage3_reason, f.stage4_planned_at, f.stage4_actual_at, f.stage4_status, f.stage4_reason, f.final_status
FROM funnel f
LEFT JOIN day1 x ON f.lead_id = x.lead_id
