WITH w AS (
SELECT lead_id,
       max(CASE WHEN step = 'LC1' THEN responded_at END) AS stage1_actual_at,
       max(CASE WHEN step = 'LC1' THEN status END) AS stage1_status,
       max(CASE WHEN step = 'LC1' THEN reason END) AS stage1_reason,
       max(CASE WHEN step = 'LC2' THEN responded_at END) AS stage2_actual_at,
       max(CASE WHEN step = 'LC2' THEN status END) AS stage2_status,
       max(CASE WHEN step = 'LC2' THEN reason END) AS stage2_reason,
       max(CASE WHEN step = 'LC3' THEN responded_at END) AS stage3_actual_at,
       max(CASE WHEN step = 'LC3' THEN status END) AS stage3_status,
       max(CASE WHEN step = 'LC3' THEN reason END) AS stage3_reason,
       max(CASE WHEN step = 'LC4' THEN responded_at END) AS stage4_actual_at,
       max(CASE WHEN step = 'LC4' THEN status END) AS stage4_status,
       max(CASE WHEN step = 'LC4' THEN reason END) AS stage4_reason
FROM latest_responses
GROUP BY lead_id
)
SELECT f.lead_id,
       f.created_at,
       f.company,
       f.contact_name,
       f.phone,
       f.email,
       f.product,
       f.description,
       f.region,
       f.lead_type,
       f.source,
       f.coordinator,
       f.salesperson,
       f.country,
       f.city,
       f.state,
       f.industry,
       f.customer_type,
       f.stage1_planned_at,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL))) THEN coalesce(f.stage1_actual_at, w.stage1_actual_at) ELSE f.stage1_actual_at END AS stage1_actual_at,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL))) THEN coalesce(f.stage1_status, w.stage1_status) ELSE f.stage1_status END AS stage1_status,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL))) THEN coalesce(f.stage1_reason, w.stage1_reason) ELSE f.stage1_reason END AS stage1_reason,
       f.stage2_planned_at,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL))) THEN coalesce(f.stage2_actual_at, w.stage2_actual_at) ELSE f.stage2_actual_at END AS stage2_actual_at,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL))) THEN coalesce(f.stage2_status, w.stage2_status) ELSE f.stage2_status END AS stage2_status,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL))) THEN coalesce(f.stage2_reason, w.stage2_reason) ELSE f.stage2_reason END AS stage2_reason,
       f.stage3_planned_at,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND (f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type = 'CRR-NG' AND f.stage4_actual_at IS NULL)) THEN coalesce(f.stage3_actual_at, w.stage3_actual_at) ELSE f.stage3_actual_at END AS stage3_actual_at,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND (f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type = 'CRR-NG' AND f.stage4_actual_at IS NULL)) THEN coalesce(f.stage3_status, w.stage3_status) ELSE f.stage3_status END AS stage3_status,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND (f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type = 'CRR-NG' AND f.stage4_actual_at IS NULL)) THEN coalesce(f.stage3_reason, w.stage3_reason) ELSE f.stage3_reason END AS stage3_reason,
       f.stage4_planned_at,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND (f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type = 'CRR-NG' AND f.stage4_actual_at IS NULL)) THEN coalesce(f.stage4_actual_at, w.stage4_actual_at) ELSE f.stage4_actual_at END AS stage4_actual_at,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND (f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type = 'CRR-NG' AND f.stage4_actual_at IS NULL)) THEN coalesce(f.stage4_status, w.stage4_status) ELSE f.stage4_status END AS stage4_status,
       CASE WHEN w.lead_id IS NOT NULL AND ((f.lead_type IN ('NBD-IN', 'NBD-OUT') AND (f.stage1_actual_at IS NULL OR f.stage2_actual_at IS NULL OR f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND (f.stage3_actual_at IS NULL OR f.stage4_actual_at IS NULL)) OR (f.lead_type = 'CRR-NG' AND f.stage4_actual_at IS NULL)) THEN coalesce(f.stage4_reason, w.stage4_reason) ELSE f.stage4_reason END AS stage4_reason,
       f.final_status
FROM funnel f
LEFT JOIN w w ON f.lead_id = w.lead_id
