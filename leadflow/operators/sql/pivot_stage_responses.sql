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
