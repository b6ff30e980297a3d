SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT' WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END AS track,
       count(*) AS leads, count(stage4_actual_at) AS completed,
       CAST(count(stage4_actual_at) AS DOUBLE) / count(*) AS share
FROM funnel
WHERE CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT' WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END IS NOT NULL
GROUP BY ALL
