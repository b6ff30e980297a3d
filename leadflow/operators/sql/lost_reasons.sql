SELECT step, status, reason, count(*) AS answers
FROM latest_responses
WHERE status IN ('Lost', 'Unqualified')
GROUP BY ALL
