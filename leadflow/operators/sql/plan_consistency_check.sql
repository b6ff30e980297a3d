WITH hol AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL),
long AS (
    SELECT lead_id, created_at, 1 AS stage, stage1_planned_at AS stored, created_at AS anchor, 1 AS n, 30 AS horizon,
           lead_type IN ('NBD-IN', 'NBD-OUT') AS ok FROM funnel
    UNION ALL
    SELECT lead_id, created_at, 2, stage2_planned_at, stage1_actual_at, 1, 30,
           lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_status = 'Qualified' FROM funnel
    UNION ALL
    SELECT lead_id, created_at, 3, stage3_planned_at,
           CASE WHEN lead_type NOT IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN stage2_actual_at ELSE created_at END, 5, 60,
           lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT')
           OR (lead_type IS NOT NULL AND lead_type NOT IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND stage2_status <> 'Lost' AND stage2_actual_at IS NOT NULL)
    FROM funnel
    UNION ALL
    SELECT lead_id, created_at, 4, stage4_planned_at,
           CASE WHEN lead_type = 'CRR-NG' THEN created_at ELSE stage3_actual_at END, 1, 30,
           (lead_type = 'CRR-NG' AND stage3_status IS NULL)
           OR (lead_type IN ('NBD-IN', 'NBD-OUT', 'NBD-CRR-IN', 'NBD-CRR-OUT') AND stage3_status = 'Qualified')
    FROM funnel
),
rows AS (SELECT row_number() OVER () AS rid, * FROM long WHERE lead_id IS NOT NULL AND stored IS NOT NULL),
days AS (
    SELECT r.rid, CAST(r.anchor AS DATE) + CAST(g.k AS INTEGER) AS d
    FROM rows r, generate_series(1, 60) g(k)
    WHERE r.anchor IS NOT NULL AND g.k <= r.horizon
),
ranked AS (
    SELECT rid, d, row_number() OVER (PARTITION BY rid ORDER BY d) AS k
    FROM days WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday FROM hol)
),
expected AS (
    SELECT r.*, CASE WHEN coalesce(r.ok, false) THEN CAST(x.d AS TIMESTAMP) + hour(r.anchor) * INTERVAL 1 HOUR + minute(r.anchor) * INTERVAL 1 MINUTE END AS exp
    FROM rows r LEFT JOIN ranked x ON x.rid = r.rid AND x.k = r.n
)
SELECT lead_id, created_at, CAST(stage AS INTEGER) AS stage, stored AS stored_planned_at, exp AS expected_planned_at
FROM expected
WHERE stored IS DISTINCT FROM exp
