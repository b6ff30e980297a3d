SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, lead_type, region, count(*) AS leads
FROM (SELECT DISTINCT * FROM leads)
GROUP BY ALL
