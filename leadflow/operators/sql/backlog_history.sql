WITH stages AS (
    SELECT * FROM (VALUES ('NBD-IN', 1), ('NBD-OUT', 1), ('NBD-CRR-IN', 3), ('NBD-CRR-OUT', 3), ('CRR-NG', 4)) t(lead_type, first_stage)
), cells AS (
    SELECT lead_type, 1 AS stage, created_at AS before, created_at, stage1_planned_at AS planned, stage1_actual_at AS actual FROM funnel WHERE lead_id IS NOT NULL
    UNION ALL SELECT lead_type, 2, stage1_actual_at, created_at, stage2_planned_at, stage2_actual_at FROM funnel WHERE lead_id IS NOT NULL
    UNION ALL SELECT lead_type, 3, stage2_actual_at, created_at, stage3_planned_at, stage3_actual_at FROM funnel WHERE lead_id IS NOT NULL
    UNION ALL SELECT lead_type, 4, stage3_actual_at, created_at, stage4_planned_at, stage4_actual_at FROM funnel WHERE lead_id IS NOT NULL
), tasks AS (
    SELECT 'LC' || stage AS step, CASE WHEN stage = first_stage THEN created_at ELSE before END AS opened, planned, actual
    FROM cells JOIN stages USING (lead_type)
    WHERE stage >= first_stage AND planned IS NOT NULL AND CASE WHEN stage = first_stage THEN created_at ELSE before END IS NOT NULL
), days AS (
    SELECT unnest(generate_series((SELECT min(opened)::date FROM tasks), DATE '2024-09-29', INTERVAL 1 DAY))::date AS day
)
SELECT day, s.step, count(opened) AS open_tasks, count(opened) FILTER (planned < day + INTERVAL 1 DAY) AS overdue_tasks
FROM days CROSS JOIN (VALUES ('LC1'), ('LC2'), ('LC3'), ('LC4')) s(step)
LEFT JOIN tasks t ON t.step = s.step AND opened < day + INTERVAL 1 DAY AND (actual IS NULL OR actual >= day + INTERVAL 1 DAY)
GROUP BY day, s.step
