-- each day against the median of the 28 days before it, per source
WITH l AS (SELECT created_at::DATE AS day, coalesce(source, chr(0)) AS source FROM leads WHERE created_at IS NOT NULL),
g AS (
    SELECT s.source, d.day::DATE AS day, (SELECT count(*) FROM l WHERE l.source = s.source AND l.day = d.day) AS leads
    FROM (SELECT DISTINCT source FROM l) s, (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS day FROM l) d
),
u AS (SELECT a.day, a.source, a.leads, median(b.leads) AS usual FROM g a JOIN g b ON a.source = b.source AND b.day BETWEEN a.day - 28 AND a.day - 1 GROUP BY ALL HAVING count(*) = 28),
p AS (
    SELECT u.day, u.source, u.leads, u.usual, greatest(median(abs(b.leads - u.usual)), 1) AS spread
    FROM u JOIN g b ON u.source = b.source AND b.day BETWEEN u.day - 28 AND u.day - 1 GROUP BY ALL
)
SELECT day, nullif(source, chr(0)) AS source, leads, usual, spread FROM p WHERE abs(leads - usual) > 4.5 * spread
