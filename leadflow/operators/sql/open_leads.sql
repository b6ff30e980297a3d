SELECT * FROM funnel WHERE lead_id IS NOT NULL AND (
      (lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_planned_at IS NOT NULL AND stage1_actual_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL))
   OR (lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_actual_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage2_actual_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL))
   OR (lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage2_actual_at IS NOT NULL AND stage3_planned_at IS NOT NULL AND stage3_actual_at IS NULL))
   OR (lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_actual_at IS NOT NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL))
   OR (lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND (stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NOT NULL AND stage3_actual_at IS NULL))
   OR (lead_type IN ('NBD-IN', 'NBD-OUT', 'NBD-CRR-IN', 'NBD-CRR-OUT') AND (stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_actual_at IS NOT NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL))
   OR (lead_type = 'CRR-NG' AND (stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL)))
