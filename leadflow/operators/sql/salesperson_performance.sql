SELECT salesperson, count(*) AS leads, count(stage4_actual_at) AS reached_stage4,
       count(*) FILTER (WHERE stage1_status = 'Lost' OR stage2_status = 'Lost' OR stage3_status = 'Lost' OR stage4_status = 'Lost') AS lost
FROM funnel
GROUP BY salesperson
