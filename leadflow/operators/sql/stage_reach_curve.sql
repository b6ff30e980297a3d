-- Kaplan-Meier estimate per track and stage; waiting rows count until the last day of the funnel
WITH f AS (
    SELECT *, CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT' WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END AS track
    FROM funnel WHERE lead_id IS NOT NULL AND created_at < TIMESTAMP '2024-09-30'
),
s AS (
    SELECT track, 1 AS stage, created_at, stage1_actual_at AS reached_at FROM f WHERE track = 'FULL'
    UNION ALL SELECT track, 2, created_at, stage2_actual_at FROM f WHERE track = 'FULL'
    UNION ALL SELECT track, 3, created_at, stage3_actual_at FROM f WHERE track IN ('FULL', 'SHORT')
    UNION ALL SELECT track, 4, created_at, stage4_actual_at FROM f WHERE track IS NOT NULL
),
d AS (
    SELECT track, stage, coalesce(reached_at < TIMESTAMP '2024-09-30', false) AS done,
           greatest(0, floor((epoch_us(CASE WHEN reached_at < TIMESTAMP '2024-09-30' THEN reached_at ELSE TIMESTAMP '2024-09-30' END) - epoch_us(created_at)) / 86400e6)) AS day
    FROM s
),
r AS (
    SELECT a.track, a.stage, a.day, a.reached, (SELECT count(*) FROM d WHERE d.track = a.track AND d.stage = a.stage AND d.day >= a.day) AS at_risk
    FROM (SELECT track, stage, day, count(*) AS reached FROM d WHERE done GROUP BY ALL) a
)
SELECT track, stage, day::BIGINT AS day, at_risk, reached, 1 - product(1 - reached / at_risk) OVER (PARTITION BY track, stage ORDER BY day) AS chance FROM r
