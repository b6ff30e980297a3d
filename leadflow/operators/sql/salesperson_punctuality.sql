WITH long AS (
    SELECT salesperson, 1 AS stage, stage1_planned_at AS p, stage1_actual_at AS a FROM funnel
    UNION ALL SELECT salesperson, 2, stage2_planned_at, stage2_actual_at FROM funnel
    UNION ALL SELECT salesperson, 3, stage3_planned_at, stage3_actual_at FROM funnel
    UNION ALL SELECT salesperson, 4, stage4_planned_at, stage4_actual_at FROM funnel
)
SELECT salesperson, CAST(stage AS INTEGER) AS stage, count(*) AS answered, count(*) FILTER (WHERE a <= p) AS on_time,
       avg(epoch_us(a - p) / 3600000000.0) AS mean_hours_late
FROM long
WHERE p IS NOT NULL AND a IS NOT NULL
GROUP BY salesperson, stage
