WITH pairs(track, stage) AS (VALUES ('FULL', 1), ('FULL', 2), ('FULL', 3), ('FULL', 4), ('SHORT', 3), ('SHORT', 4), ('ENTRY', 4)),
long AS (
    SELECT CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT' WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END AS track, 1 AS stage, stage1_planned_at AS p, stage1_actual_at AS a FROM funnel
    UNION ALL SELECT CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT' WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END, 2, stage2_planned_at, stage2_actual_at FROM funnel
    UNION ALL SELECT CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT' WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END, 3, stage3_planned_at, stage3_actual_at FROM funnel
    UNION ALL SELECT CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT' WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END, 4, stage4_planned_at, stage4_actual_at FROM funnel
)
SELECT l.track, CAST(l.stage AS INTEGER) AS stage, count(*) AS answered, count(*) FILTER (WHERE a <= p) AS on_time,
       avg(epoch_us(a - p) / 3600000000.0) AS mean_hours_late
FROM long l JOIN pairs USING (track, stage)
WHERE p IS NOT NULL AND a IS NOT NULL
GROUP BY l.track, l.stage
