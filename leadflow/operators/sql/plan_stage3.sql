WITH hol AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL),
pool3 AS (SELECT lead_id,
                    CASE WHEN lead_type NOT IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN stage2_actual_at ELSE created_at END AS anchor
             FROM funnel WHERE lead_id IS NOT NULL AND stage3_planned_at IS NULL),
cand3 AS (
    SELECT p.*, CAST(p.anchor AS DATE) + CAST(g.n AS INTEGER) AS d
    FROM pool3 p, generate_series(1, 60) g(n)
    WHERE p.anchor IS NOT NULL
),
work3 AS (SELECT * FROM cand3 WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday FROM hol)),
fifth3 AS (SELECT lead_id, d FROM (
    SELECT lead_id, d, row_number() OVER (PARTITION BY lead_id ORDER BY d) AS k FROM work3) WHERE k = 5),
res3 AS (
    SELECT f.lead_id,
           CASE WHEN f.lead_type NOT IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND f.stage2_status <> 'Lost' AND f.stage2_actual_at IS NOT NULL
                THEN (CAST(x.d AS TIMESTAMP) + hour(f.stage2_actual_at) * INTERVAL 1 HOUR + minute(f.stage2_actual_at) * INTERVAL 1 MINUTE)
                WHEN f.lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN (CAST(x.d AS TIMESTAMP) + hour(f.created_at) * INTERVAL 1 HOUR + minute(f.created_at) * INTERVAL 1 MINUTE) END AS v
    FROM funnel f JOIN fifth3 x ON f.lead_id = x.lead_id
    WHERE f.stage3_planned_at IS NULL
),
day3 AS (SELECT lead_id, max(v) AS v, count(v) AS n FROM res3 GROUP BY lead_id)
SELECT f.lead_id, f.created_at, f.company, f.contact_name, f.phone, f.email, f.product, f.description, f.region, f.lead_type, f.source, f.coordinator, f.salesperson, f.country, f.city, f.state, f.industry, f.customer_type, f.stage1_planned_at, f.stage1_actual_at, f.stage1_status, f.stage1_reason, f.stage2_planned_at, f.stage2_actual_at, f.stage2_status, f.stage2_reason, CAST(CASE WHEN f.lead_id IS NOT NULL AND f.stage3_planned_at IS NULL AND x.n >= 1 THEN (CASE WHEN x.n > 1 THEN error('several stage-3 plans') ELSE x.v END) ELSE f.stage3_planned_at END AS TIMESTAMP) AS stage3_planned_at, f.stage3_actual_at, f.stage3_status, f.stage3_reason, f.stage4_planned_at, f.stage4_actual_at, f.stage4_status, f.stage4_reason, f.final_status
FROM funnel f
LEFT JOIN day3 x ON f.lead_id = x.lead_id
