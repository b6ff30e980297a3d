-- the funnel with the newest answers and due times by today's holidays
WITH answers AS (
    SELECT lead_id, step, responded_at, status, reason FROM responses WHERE step IN ('LC1', 'LC3', 'LC4')
    UNION ALL SELECT lead_id, 'LC2', responded_at, status, reason FROM stage2_responses
),
newest AS (
    SELECT * FROM answers WHERE lead_id IS NOT NULL AND responded_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lead_id, step ORDER BY responded_at DESC, status DESC NULLS LAST, reason DESC NULLS LAST) = 1
),
tracked AS (
    SELECT *, CASE WHEN lead_type IN ('NBD-IN', 'NBD-OUT') THEN 'FULL' WHEN lead_type IN ('NBD-CRR-IN', 'NBD-CRR-OUT') THEN 'SHORT'
                   WHEN lead_type = 'CRR-NG' THEN 'ENTRY' END AS track
    FROM funnel
),
filled AS (
    SELECT f.* REPLACE (
        CASE WHEN n1.step IS NOT NULL THEN n1.responded_at ELSE stage1_actual_at END AS stage1_actual_at,
        CASE WHEN n1.step IS NOT NULL THEN n1.status ELSE stage1_status END AS stage1_status,
        CASE WHEN n1.step IS NOT NULL THEN n1.reason ELSE stage1_reason END AS stage1_reason,
        CASE WHEN n2.step IS NOT NULL THEN n2.responded_at ELSE stage2_actual_at END AS stage2_actual_at,
        CASE WHEN n2.step IS NOT NULL THEN n2.status ELSE stage2_status END AS stage2_status,
        CASE WHEN n2.step IS NOT NULL THEN n2.reason ELSE stage2_reason END AS stage2_reason,
        CASE WHEN n3.step IS NOT NULL THEN n3.responded_at ELSE stage3_actual_at END AS stage3_actual_at,
        CASE WHEN n3.step IS NOT NULL THEN n3.status ELSE stage3_status END AS stage3_status,
        CASE WHEN n3.step IS NOT NULL THEN n3.reason ELSE stage3_reason END AS stage3_reason,
        CASE WHEN n4.step IS NOT NULL THEN n4.responded_at ELSE stage4_actual_at END AS stage4_actual_at,
        CASE WHEN n4.step IS NOT NULL THEN n4.status ELSE stage4_status END AS stage4_status,
        CASE WHEN n4.step IS NOT NULL THEN n4.reason ELSE stage4_reason END AS stage4_reason)
    FROM tracked f
    LEFT JOIN newest n1 ON n1.lead_id = f.lead_id AND n1.step = 'LC1' AND track = 'FULL'
    LEFT JOIN newest n2 ON n2.lead_id = f.lead_id AND n2.step = 'LC2' AND track = 'FULL'
    LEFT JOIN newest n3 ON n3.lead_id = f.lead_id AND n3.step = 'LC3' AND track IS NOT NULL
    LEFT JOIN newest n4 ON n4.lead_id = f.lead_id AND n4.step = 'LC4' AND track IS NOT NULL
),
anchored AS (
    SELECT *,
        CASE WHEN track = 'FULL' THEN created_at END AS t1,
        CASE WHEN track = 'FULL' AND stage1_status = 'Qualified' THEN stage1_actual_at END AS t2,
        CASE WHEN track = 'SHORT' THEN created_at WHEN stage2_status <> 'Lost' THEN stage2_actual_at END AS t3,
        CASE WHEN track = 'ENTRY' THEN created_at WHEN stage3_status = 'Qualified' THEN stage3_actual_at END AS t4
    FROM filled
),
anchors AS (
    SELECT DISTINCT CAST(t AS DATE) AS a
    FROM (SELECT unnest([t1, t2, t3, t4]) AS t FROM anchored) WHERE t IS NOT NULL
),
working AS (
    SELECT a, n, a + CAST(n AS INTEGER) AS d FROM anchors, generate_series(1, 60) g(n)
    WHERE isodow(a + CAST(n AS INTEGER)) <= 5 AND (a + CAST(n AS INTEGER)) NOT IN (SELECT holiday FROM holidays WHERE holiday IS NOT NULL)
),
ranked AS (SELECT *, row_number() OVER (PARTITION BY a ORDER BY d) AS k FROM working),
first_day AS (SELECT a, d FROM ranked WHERE k = 1 AND n <= 30),
fifth_day AS (SELECT a, d FROM ranked WHERE k = 5),
planned AS (
    SELECT f.* EXCLUDE (t1, t2, t3, t4) REPLACE (
        CASE WHEN mended THEN d1.d + (date_trunc('minute', t1) - date_trunc('day', t1)) ELSE stage1_planned_at END AS stage1_planned_at,
        CASE WHEN mended THEN d2.d + (date_trunc('minute', t2) - date_trunc('day', t2)) ELSE stage2_planned_at END AS stage2_planned_at,
        CASE WHEN mended THEN d3.d + (date_trunc('minute', t3) - date_trunc('day', t3)) ELSE stage3_planned_at END AS stage3_planned_at,
        CASE WHEN mended THEN d4.d + (date_trunc('minute', t4) - date_trunc('day', t4)) ELSE stage4_planned_at END AS stage4_planned_at)
    FROM (SELECT *, lead_id IS NOT NULL AND track IS NOT NULL AS mended FROM anchored) f
    LEFT JOIN first_day d1 ON d1.a = CAST(t1 AS DATE)
    LEFT JOIN first_day d2 ON d2.a = CAST(t2 AS DATE)
    LEFT JOIN fifth_day d3 ON d3.a = CAST(t3 AS DATE)
    LEFT JOIN first_day d4 ON d4.a = CAST(t4 AS DATE)
),
masked AS (
    SELECT *, concat(CAST(stage1_planned_at IS NOT NULL AS INTEGER), CAST(stage2_planned_at IS NOT NULL AS INTEGER),
                     CAST(stage3_planned_at IS NOT NULL AS INTEGER), CAST(stage4_planned_at IS NOT NULL AS INTEGER)) AS mask
    FROM planned
)
SELECT * EXCLUDE (track, mended, mask) REPLACE (
    CASE WHEN NOT mended THEN final_status
         WHEN track = 'FULL' AND mask = '1000' THEN coalesce(stage1_status, 'No Status Updated')
         WHEN track = 'FULL' AND mask = '1100' THEN coalesce(stage2_status, stage1_status, 'Error')
         WHEN track = 'FULL' AND mask = '1110' THEN coalesce(stage3_status, stage2_status, stage1_status, 'No Status Updated')
         WHEN track = 'FULL' AND mask = '1111' THEN coalesce(stage4_status, stage3_status, 'error')
         WHEN track = 'SHORT' AND mask = '0010' THEN coalesce(stage3_status, 'No Status Updated')
         WHEN track = 'SHORT' AND mask = '0011' THEN coalesce(stage4_status, stage3_status, 'No Status Updated')
         WHEN track = 'ENTRY' AND mask = '0001' THEN coalesce(stage4_status, 'Completed')
         ELSE final_status END AS final_status)
FROM masked
