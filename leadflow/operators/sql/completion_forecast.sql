-- chances from the reach curve of stage 4, added up over the waiting leads of each salesperson
WITH f AS (
    SELECT lead_id, salesperson, created_at, stage4_actual_at,
           CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT' WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END AS track,
           coalesce(stage4_actual_at < TIMESTAMP '2024-09-30', false) AS done,
           greatest(0, floor((epoch_us(CASE WHEN stage4_actual_at < TIMESTAMP '2024-09-30' THEN stage4_actual_at ELSE TIMESTAMP '2024-09-30' END) - epoch_us(created_at)) / 86400e6)) AS day
    FROM funnel WHERE lead_id IS NOT NULL AND created_at < TIMESTAMP '2024-09-30'
),
r AS (
    SELECT a.track, a.day, a.reached, (SELECT count(*) FROM f WHERE f.track = a.track AND f.day >= a.day) AS at_risk
    FROM (SELECT track, day, count(*) AS reached FROM f WHERE done AND track IS NOT NULL GROUP BY ALL) a
),
c AS (SELECT track, day, 1 - product(1 - reached / at_risk) OVER (PARTITION BY track ORDER BY day) AS chance FROM r),
w AS (
    SELECT f.*, coalesce((SELECT max(chance) FROM c WHERE c.track = f.track AND c.day <= f.day), 0) AS c0,
           coalesce((SELECT max(chance) FROM c WHERE c.track = f.track AND c.day <= f.day + 30), 0) AS c1
    FROM f WHERE track IS NOT NULL AND NOT done
)
SELECT salesperson, count(*) AS waiting, sum(CASE WHEN c0 < 1 THEN (c1 - c0) / (1 - c0) ELSE 0 END) AS expected,
       count(*) FILTER (lead_id IN (SELECT lead_id FROM responses WHERE lead_id IS NOT NULL AND step = 'LC4' AND responded_at >= TIMESTAMP '2024-09-30' AND responded_at < TIMESTAMP '2024-10-30')) AS completed
FROM w GROUP BY salesperson
