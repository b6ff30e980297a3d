SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       CASE WHEN created_at IS NOT NULL AND company IS NOT NULL AND company IN (SELECT company FROM partners) THEN 'partner'
            WHEN created_at IS NOT NULL AND company IS NOT NULL THEN 'funnel'
            ELSE 'none' END AS route,
       count(*) AS leads
FROM (SELECT DISTINCT * FROM leads)
GROUP BY ALL
