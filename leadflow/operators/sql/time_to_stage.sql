SELECT lead_id, created_at, stage, epoch_us(t - created_at) / 3600000000.0 AS hours
FROM (
    SELECT lead_id, created_at, 1 AS stage, stage1_actual_at AS t FROM funnel
    UNION ALL SELECT lead_id, created_at, 2, stage2_actual_at FROM funnel
    UNION ALL SELECT lead_id, created_at, 3, stage3_actual_at FROM funnel
    UNION ALL SELECT lead_id, created_at, 4, stage4_actual_at FROM funnel
)
WHERE lead_id IS NOT NULL AND t IS NOT NULL
