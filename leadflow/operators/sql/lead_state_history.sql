WITH days AS (
    SELECT unnest(generate_series((SELECT min(stored_at)::date FROM latest_versions), (SELECT max(stored_at)::date FROM latest_versions), INTERVAL 1 DAY))::date AS day
), ranked AS (
    SELECT lead_id, step, day, responded_at, status, reason,
           row_number() OVER (PARTITION BY lead_id, step, day
                              ORDER BY stored_at DESC, responded_at DESC NULLS LAST, status DESC NULLS LAST, reason DESC NULLS LAST) AS place
    FROM latest_versions JOIN days ON stored_at::date <= day
    WHERE lead_id IS NOT NULL
)
SELECT lead_id, step, day, responded_at, status, reason FROM ranked WHERE place = 1
