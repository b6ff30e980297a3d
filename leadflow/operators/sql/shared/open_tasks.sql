-- open leads with their current task and both links
WITH o AS (SELECT *, CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_planned_at IS NOT NULL AND stage1_actual_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL) THEN 'LC1'
     WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_actual_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage2_actual_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL) THEN 'LC2'
     WHEN (lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_actual_at IS NOT NULL AND stage2_actual_at IS NOT NULL AND stage3_planned_at IS NOT NULL AND stage3_actual_at IS NULL AND stage4_planned_at IS NULL)) OR (lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND (stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NOT NULL AND stage3_actual_at IS NULL)) THEN 'LC3'
     WHEN (lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_actual_at IS NOT NULL AND stage2_actual_at IS NOT NULL AND stage3_actual_at IS NOT NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL)) OR (lead_type = 'CRR-NG' AND (stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL))
          OR (lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND (stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_actual_at IS NOT NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL)) THEN 'LC4'
     WHEN stage4_actual_at IS NOT NULL THEN 'Completed'
     ELSE 'Unknown' END AS current_step FROM funnel WHERE lead_id IS NOT NULL AND (
      (lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_planned_at IS NOT NULL AND stage1_actual_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL))
   OR (lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_actual_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage2_actual_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NULL))
   OR (lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage2_actual_at IS NOT NULL AND stage3_planned_at IS NOT NULL AND stage3_actual_at IS NULL))
   OR (lead_type IN ('NBD-IN', 'NBD-OUT') AND (stage1_planned_at IS NOT NULL AND stage2_planned_at IS NOT NULL AND stage3_actual_at IS NOT NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL))
   OR (lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND (stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NOT NULL AND stage3_actual_at IS NULL))
   OR (lead_type IN ('NBD-IN', 'NBD-OUT', 'NBD-CRR-IN', 'NBD-CRR-OUT') AND (stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_actual_at IS NOT NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL))
   OR (lead_type = 'CRR-NG' AND (stage1_planned_at IS NULL AND stage2_planned_at IS NULL AND stage3_planned_at IS NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL)))),
t AS (
    SELECT *,
        CASE current_step WHEN 'LC1' THEN stage1_planned_at WHEN 'LC2' THEN stage2_planned_at
             WHEN 'LC3' THEN stage3_planned_at WHEN 'LC4' THEN stage4_planned_at END AS due_at,
        CASE current_step WHEN 'LC1' THEN 'L1 ACCOUNT QUALIFICATION' WHEN 'LC2' THEN 'INTRO MEETING'
             WHEN 'LC3' THEN 'FK & FEASIBILITY' WHEN 'LC4' THEN 'COMPLETE DATA ENTRY' ELSE current_step END AS step_name,
        CASE current_step WHEN 'LC1' THEN 'CHECK ACCOUNT DETAILS' WHEN 'LC2' THEN 'GET INTRO MEETING'
             WHEN 'LC3' THEN 'CHECK PRODUCT FEASIBILITY' WHEN 'LC4' THEN 'PUSH DATA IN FUNNEL' ELSE current_step END AS instruction
    FROM o
)
SELECT *,
           CASE WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') AND stage3_status IS NOT NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL
          THEN 'https://forms.example.com/handoff-short?prefill=1' || '&lead_id=' || coalesce(lead_id, '') || '&company=' || coalesce(company, '') || '&contact_name=' || coalesce(contact_name, '') || '&product=' || coalesce(product, '') || '&description=' || coalesce(description, '') || '&phone=' || coalesce(phone, '') || '&email=' || coalesce(email, '') || '&region=' || coalesce(region, '') || '&lead_type=' || coalesce(lead_type, '') || '&source=' || coalesce(source, '') || '&coordinator=' || coalesce(coordinator, '') || '&salesperson=' || coalesce(salesperson, '')
     WHEN lead_type IN ('NBD-IN', 'NBD-OUT') AND stage3_status IS NOT NULL AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL
          THEN 'https://forms.example.com/handoff-full?prefill=1' || '&lead_id=' || coalesce(lead_id, '') || '&company=' || coalesce(company, '') || '&contact_name=' || coalesce(contact_name, '') || '&product=' || coalesce(product, '') || '&description=' || coalesce(description, '') || '&phone=' || coalesce(phone, '') || '&email=' || coalesce(email, '') || '&region=' || coalesce(region, '') || '&lead_type=' || coalesce(lead_type, '') || '&source=' || coalesce(source, '') || '&coordinator=' || coalesce(coordinator, '') || '&salesperson=' || coalesce(salesperson, '') || '&industry=' || coalesce(industry, '') || '&customer_type=' || coalesce(customer_type, '')
     WHEN lead_type = 'CRR-NG' AND stage4_planned_at IS NOT NULL AND stage4_actual_at IS NULL
          THEN 'https://forms.example.com/handoff-entry?prefill=1' || '&lead_id=' || coalesce(lead_id, '') || '&company=' || coalesce(company, '') || '&contact_name=' || coalesce(contact_name, '') || '&product=' || coalesce(product, '') || '&description=' || coalesce(description, '') || '&phone=' || coalesce(phone, '') || '&email=' || coalesce(email, '') || '&region=' || coalesce(region, '') || '&lead_type=' || 'NBD-CRR-IN' || '&source=' || coalesce(source, '') || '&coordinator=' || coalesce(coordinator, '') || '&salesperson=' || coalesce(salesperson, '')
     ELSE '' END AS handoff_link, CASE WHEN current_step = 'LC2' THEN 'https://forms.example.com/stage2-update?prefill=1&lead_id=' || lead_id || '&step=LC2'
     ELSE 'https://forms.example.com/step-update?prefill=1&lead_id=' || lead_id || '&step=' || current_step END AS completion_link
    FROM t
