WITH hol AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL),
span AS (SELECT min(CAST(created_at AS DATE)) AS lo, max(CAST(created_at AS DATE)) AS hi FROM leads)
SELECT CAST(g.d AS DATE) AS day, isodow(g.d) <= 5 AND CAST(g.d AS DATE) NOT IN (SELECT holiday FROM hol) AS is_working
FROM span, generate_series(CAST(span.lo AS TIMESTAMP), CAST(span.hi + 60 AS TIMESTAMP), INTERVAL 1 DAY) g(d)
