SELECT lead_id, created_at, company, contact_name, phone, email, product, description, region, lead_type, source, coordinator, salesperson, country, city, state, industry, customer_type, stage1_planned_at, stage1_actual_at, stage1_status, stage1_reason, stage2_planned_at, stage2_actual_at, stage2_status, stage2_reason, stage3_planned_at, stage3_actual_at, stage3_status, stage3_reason, stage4_planned_at, stage4_actual_at, stage4_status, stage4_reason, CASE WHEN lead_id IS NULL THEN final_status
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL THEN coalesce(stage1_status, 'No Status Updated')
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL THEN coalesce(stage2_status, stage1_status, 'Error')
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NULL THEN coalesce(stage3_status, stage2_status, stage1_status, 'No Status Updated')
            WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NOT NULL THEN coalesce(stage4_status, stage3_status, 'error')
            WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NULL THEN coalesce(stage3_status, 'No Status Updated')
            WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NOT NULL AND stage4_planned_at IS NOT NULL THEN coalesce(stage4_status, stage3_status, 'No Status Updated')
            WHEN lead_type = 'CRR-NG' AND stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NOT NULL THEN coalesce(stage4_status, 'Completed')
            ELSE final_status END AS final_status
FROM funnel
