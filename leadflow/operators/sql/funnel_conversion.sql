WITH pairs(track, stage) AS (VALUES ('FULL', 1), ('FULL', 2), ('FULL', 3), ('FULL', 4), ('SHORT', 3), ('SHORT', 4), ('ENTRY', 4)),
f AS (SELECT CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT' WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END AS track, * FROM funnel)
SELECT p.track, CAST(p.stage AS INTEGER) AS stage,
       (SELECT count(*) FROM f WHERE f.track = p.track) AS entered,
       (SELECT count(*) FROM f WHERE f.track = p.track AND CASE p.stage WHEN 1 THEN stage1_actual_at WHEN 2 THEN stage2_actual_at
            WHEN 3 THEN stage3_actual_at ELSE stage4_actual_at END IS NOT NULL) AS reached,
       (SELECT count(*) FROM f WHERE f.track = p.track AND CASE p.stage WHEN 1 THEN stage1_status WHEN 2 THEN stage2_status
            WHEN 3 THEN stage3_status ELSE stage4_status END = 'Qualified') AS qualified
FROM pairs p
