WITH hol AS (SELECT DISTINCT holiday FROM holidays WHERE holiday IS NOT NULL),
anchors AS (SELECT DISTINCT CAST(created_at AS DATE) AS anchor_date FROM leads WHERE created_at IS NOT NULL),
ns(n, horizon) AS (VALUES (1, 30), (5, 60)),
work AS (
    SELECT a.anchor_date, ns.n, a.anchor_date + CAST(g.k AS INTEGER) AS d
    FROM anchors a, ns, generate_series(1, 60) g(k)
    WHERE g.k <= ns.horizon
),
ranked AS (
    SELECT anchor_date, n, d, row_number() OVER (PARTITION BY anchor_date, n ORDER BY d) AS r
    FROM work WHERE isodow(d) <= 5 AND d NOT IN (SELECT holiday FROM hol)
)
SELECT a.anchor_date, CAST(ns.n AS INTEGER) AS n, r.d AS due_date
FROM anchors a CROSS JOIN ns
LEFT JOIN ranked r ON r.anchor_date = a.anchor_date AND r.n = ns.n AND r.r = ns.n
