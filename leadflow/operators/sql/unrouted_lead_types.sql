SELECT lead_type, count(*) AS leads
FROM (SELECT DISTINCT * FROM leads)
WHERE lead_type IS NULL OR lead_type NOT IN ('NBD-IN', 'NBD-OUT', 'NBD-CRR-IN', 'NBD-CRR-OUT', 'CRR-NG')
GROUP BY lead_type
