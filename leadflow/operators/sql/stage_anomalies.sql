WITH m AS (
    SELECT lead_id, created_at, lead_type, final_status, CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT' WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END AS track,
           (CASE WHEN stage1_planned_at IS NULL THEN '0' ELSE '1' END) || (CASE WHEN stage2_planned_at IS NULL THEN '0' ELSE '1' END) ||
           (CASE WHEN stage3_planned_at IS NULL THEN '0' ELSE '1' END) || (CASE WHEN stage4_planned_at IS NULL THEN '0' ELSE '1' END) AS mask
    FROM funnel
)
SELECT lead_id, created_at, lead_type, mask, final_status
FROM m
WHERE lead_id IS NOT NULL AND track IS NOT NULL AND mask <> '0000'
  AND NOT ((track = 'FULL' AND mask IN ('1000', '1100', '1110', '1111'))
        OR (track = 'SHORT' AND mask IN ('0010', '0011'))
        OR (track = 'ENTRY' AND mask = '0001'))
