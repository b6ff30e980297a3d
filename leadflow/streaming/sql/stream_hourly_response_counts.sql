SELECT date_trunc('hour', responded_at) AS window_start, step, count(*) AS answers
FROM (
    SELECT step, responded_at FROM responses WHERE step IN ('LC1', 'LC3', 'LC4')
    UNION ALL
    SELECT 'LC2', responded_at FROM stage2_responses
)
WHERE responded_at IS NOT NULL
GROUP BY ALL
