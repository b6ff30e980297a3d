WITH hol AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL),
s0 AS (SELECT lead_id, created_at, company, contact_name, phone, email, product, description, region, lead_type, source, coordinator, salesperson, country, city, state, industry, customer_type, stage1_planned_at, stage1_actual_at, stage1_status, stage1_reason, stage2_planned_at, stage2_actual_at, stage2_status, stage2_reason, stage3_planned_at, stage3_actual_at, stage3_status, stage3_reason, stage4_planned_at, stage4_actual_at, stage4_status, stage4_reason, CASE WHEN lead_id IS NULL THEN final_status
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL THEN coalesce(stage1_status, 'No Status Updated')
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL THEN coalesce(stage2_status, stage1_status, 'Error')
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NULL THEN coalesce(stage3_status, stage2_status, stage1_status, 'No Status Updated')
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NOT NULL THEN coalesce(stage4_status, stage3_status, 'error')
            WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NULL THEN coalesce(stage3_status, 'No Status Updated')
            WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NOT NULL THEN coalesce(stage4_status, stage3_status, 'No Status Updated')
            WHEN lead_type = 'CRR-NG' AND stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NOT NULL THEN coalesce(stage4_status, 'Completed')
            ELSE final_status END AS final_status
FROM funnel),
pool1 AS (SELECT lead_id, created_at AS anchor FROM s0
             WHERE lead_id IS NOT NULL AND lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NULL),
cand1 AS (
    SELECT p.*, CAST(p.anchor AS DATE) + CAST(g.n AS INTEGER) AS d
    FROM pool1 p, generate_series(1, 30) g(n)
    WHERE p.anchor IS NOT NULL
),
work1 AS (SELECT * FROM cand1 WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday FROM hol)),
day1 AS (SELECT lead_id, min(d) AS d FROM work1 GROUP BY lead_id),
s1 AS (SELECT f.lead_id, f.created_at, f.company, f.contact_name, f.phone, f.email, f.product, f.description, f.region, f.lead_type, f.source, f.coordinator, f.salesperson, f.country, f.city, f.state, f.industry, f.customer_type, CAST(CASE WHEN f.lead_id IS NOT NULL AND f.lead_type IN ('NBD-IN', 'NBD-OUT') AND f.stage1_planned_at IS NULL THEN (CAST(x.d AS TIMESTAMP) + hour(f.created_at) * INTERVAL 1 HOUR + minute(f.created_at) * INTERVAL 1 MINUTE) ELSE f.stage1_planned_at END AS TIMESTAMP) AS stage1_planned_at, f.stage1_actual_at, f.stage1_status, f.stage1_reason, f.stage2_planned_at, f.stage2_actual_at, f.stage2_status, f.stage2_reason, f.stage3_planned_at, f.stage3_actual_at, f.stage3_status, f.stage3_reason, f.stage4_planned_at, f.stage4_actual_at, f.stage4_status, f.stage4_reason, f.final_status
FROM s0 f
LEFT JOIN day1 x ON f.lead_id = x.lead_id),
pool2 AS (SELECT lead_id, stage1_actual_at AS anchor FROM s1
             WHERE lead_id IS NOT NULL AND lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_status = 'Qualified' AND stage2_planned_at IS NULL),
cand2 AS (
    SELECT p.*, CAST(p.anchor AS DATE) + CAST(g.n AS INTEGER) AS d
    FROM pool2 p, generate_series(1, 30) g(n)
    WHERE p.anchor IS NOT NULL
),
work2 AS (SELECT * FROM cand2 WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday FROM hol)),
day2 AS (SELECT lead_id, min(d) AS d FROM work2 GROUP BY lead_id),
s2 AS (SELECT f.lead_id, f.created_at, f.company, f.contact_name, f.phone, f.email, f.product, f.description, f.region, f.lead_type, f.source, f.coordinator, f.salesperson, f.country, f.city, f.state, f.industry, f.customer_type, f.stage1_planned_at, f.stage1_actual_at, f.stage1_status, f.stage1_reason, CAST(CASE WHEN f.lead_id IS NOT NULL AND f.lead_type IN ('NBD-IN', 'NBD-OUT') AND f.stage1_status = 'Qualified' AND f.stage2_planned_at IS NULL THEN (CAST(x.d AS TIMESTAMP) + hour(f.stage1_actual_at) * INTERVAL 1 HOUR + minute(f.stage1_actual_at) * INTERVAL 1 MINUTE) ELSE f.stage2_planned_at END AS TIMESTAMP) AS stage2_planned_at, f.stage2_actual_at, f.stage2_status, f.stage2_reason, f.stage3_planned_at, f.stage3_actual_at, f.stage3_status, f.stage3_reason, f.stage4_planned_at, f.stage4_actual_at, f.stage4_status, f.stage4_reason, f.final_status
FROM s1 f
LEFT JOIN day2 x ON f.lead_id = x.lead_id),
pool3 AS (SELECT lead_id,
                    CASE WHEN lead_type NOT IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN stage2_actual_at ELSE created_at END AS anchor
             FROM s2 WHERE lead_id IS NOT NULL AND stage3_planned_at IS NULL),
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
    FROM s2 f JOIN fifth3 x ON f.lead_id = x.lead_id
    WHERE f.stage3_planned_at IS NULL
),
day3 AS (SELECT lead_id, max(v) AS v, count(v) AS n FROM res3 GROUP BY lead_id),
s3 AS (SELECT f.lead_id, f.created_at, f.company, f.contact_name, f.phone, f.email, f.product, f.description, f.region, f.lead_type, f.source, f.coordinator, f.salesperson, f.country, f.city, f.state, f.industry, f.customer_type, f.stage1_planned_at, f.stage1_actual_at, f.stage1_status, f.stage1_reason, f.stage2_planned_at, f.stage2_actual_at, f.stage2_status, f.stage2_reason, CAST(CASE WHEN f.lead_id IS NOT NULL AND f.stage3_planned_at IS NULL AND x.n >= 1 THEN (CASE WHEN x.n > 1 THEN error('several stage-3 plans') ELSE x.v END) ELSE f.stage3_planned_at END AS TIMESTAMP) AS stage3_planned_at, f.stage3_actual_at, f.stage3_status, f.stage3_reason, f.stage4_planned_at, f.stage4_actual_at, f.stage4_status, f.stage4_reason, f.final_status
FROM s2 f
LEFT JOIN day3 x ON f.lead_id = x.lead_id),
pool4 AS (SELECT lead_id, lead_type,
                    CASE WHEN lead_type = 'CRR-NG' THEN created_at ELSE stage3_actual_at END AS anchor
             FROM s3 WHERE lead_id IS NOT NULL AND stage4_planned_at IS NULL),
cand4 AS (
    SELECT p.*, CAST(p.anchor AS DATE) + CAST(g.n AS INTEGER) AS d
    FROM pool4 p, generate_series(1, 30) g(n)
    WHERE p.anchor IS NOT NULL
),
work4 AS (SELECT * FROM cand4 WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday FROM hol)),
grp4 AS (SELECT lead_id, lead_type, min(d) AS d FROM work4 GROUP BY lead_id, lead_type),
day4 AS (SELECT lead_id, min(d) AS d, count(*) AS n FROM grp4 GROUP BY lead_id),
s4 AS (SELECT f.lead_id, f.created_at, f.company, f.contact_name, f.phone, f.email, f.product, f.description, f.region, f.lead_type, f.source, f.coordinator, f.salesperson, f.country, f.city, f.state, f.industry, f.customer_type, f.stage1_planned_at, f.stage1_actual_at, f.stage1_status, f.stage1_reason, f.stage2_planned_at, f.stage2_actual_at, f.stage2_status, f.stage2_reason, f.stage3_planned_at, f.stage3_actual_at, f.stage3_status, f.stage3_reason, CAST(CASE WHEN f.lead_id IS NOT NULL AND f.stage4_planned_at IS NULL AND x.d IS NOT NULL THEN (
              CASE WHEN x.n > 1 THEN error('stage-4 plans of several lead types')
                   WHEN f.lead_type = 'CRR-NG' AND f.stage3_status IS NULL THEN (CAST(x.d AS TIMESTAMP) + hour(f.created_at) * INTERVAL 1 HOUR + minute(f.created_at) * INTERVAL 1 MINUTE)
                   WHEN f.lead_type IN ('NBD-IN', 'NBD-OUT', 'NBD-CRR-IN', 'NBD-CRR-OUT') AND f.stage3_status = 'Qualified'
                   THEN (CAST(x.d AS TIMESTAMP) + hour(f.stage3_actual_at) * INTERVAL 1 HOUR + minute(f.stage3_actual_at) * INTERVAL 1 MINUTE) END)
         ELSE f.stage4_planned_at END AS TIMESTAMP) AS stage4_planned_at, f.stage4_actual_at, f.stage4_status, f.stage4_reason, f.final_status
FROM s3 f
LEFT JOIN day4 x ON f.lead_id = x.lead_id)
SELECT lead_id, created_at, company, contact_name, phone, email, product, description, region, lead_type, source, coordinator, salesperson, country, city, state, industry, customer_type, stage1_planned_at, stage1_actual_at, stage1_status, stage1_reason, stage2_planned_at, stage2_actual_at, stage2_status, stage2_reason, stage3_planned_at, stage3_actual_at, stage3_status, stage3_reason, stage4_planned_at, stage4_actual_at, stage4_status, stage4_reason, CASE WHEN lead_id IS NULL THEN final_status
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL THEN coalesce(stage1_status, 'No Status Updated')
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL THEN coalesce(stage2_status, stage1_status, 'Error')
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NULL THEN coalesce(stage3_status, stage2_status, stage1_status, 'No Status Updated')
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NOT NULL THEN coalesce(stage4_status, stage3_status, 'error')
            WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NULL THEN coalesce(stage3_status, 'No Status Updated')
            WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NOT NULL THEN coalesce(stage4_status, stage3_status, 'No Status Updated')
            WHEN lead_type = 'CRR-NG' AND stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NOT NULL THEN coalesce(stage4_status, 'Completed')
            ELSE final_status END AS final_status
FROM s4
