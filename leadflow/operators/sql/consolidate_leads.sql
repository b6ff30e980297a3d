-- the newest filled value of every column, then the exact spelling of lead types and partner companies
WITH long AS (
    UNPIVOT (SELECT lead_id, created_at, company, contact_name, phone, email, product, description, region, lead_type, source, coordinator, salesperson, country, city, state, industry, customer_type
             FROM leads WHERE lead_id IS NOT NULL)
    ON COLUMNS(* EXCLUDE (lead_id, created_at)) INTO NAME field VALUE value
),
best AS (
    SELECT lead_id, field, value FROM long WHERE trim(value, ' ') <> ''
    QUALIFY row_number() OVER (PARTITION BY lead_id, field ORDER BY created_at DESC NULLS LAST, value DESC) = 1
),
merged AS (
    SELECT i.lead_id, i.created_at, max(value) FILTER (field = 'company') AS company, max(value) FILTER (field = 'contact_name') AS contact_name,
           max(value) FILTER (field = 'phone') AS phone, max(value) FILTER (field = 'email') AS email, max(value) FILTER (field = 'product') AS product,
           max(value) FILTER (field = 'description') AS description, max(value) FILTER (field = 'region') AS region, max(value) FILTER (field = 'lead_type') AS lead_type,
           max(value) FILTER (field = 'source') AS source, max(value) FILTER (field = 'coordinator') AS coordinator, max(value) FILTER (field = 'salesperson') AS salesperson,
           max(value) FILTER (field = 'country') AS country, max(value) FILTER (field = 'city') AS city, max(value) FILTER (field = 'state') AS state,
           max(value) FILTER (field = 'industry') AS industry, max(value) FILTER (field = 'customer_type') AS customer_type
    FROM (SELECT lead_id, min(created_at) AS created_at FROM leads WHERE lead_id IS NOT NULL GROUP BY lead_id) i LEFT JOIN best USING (lead_id) GROUP BY ALL
),
every AS (SELECT * FROM merged UNION ALL SELECT DISTINCT * FROM leads WHERE lead_id IS NULL)
SELECT DISTINCT * REPLACE (
    coalesce((SELECT t FROM (SELECT unnest(['NBD-IN', 'NBD-OUT', 'NBD-CRR-IN', 'NBD-CRR-OUT', 'CRR-NG']) AS t) WHERE lower(t) = lower(trim(lead_type, ' '))), lead_type) AS lead_type,
    CASE WHEN company IN (SELECT company FROM partners) THEN company
         ELSE coalesce((SELECT min(p.company) FROM partners p WHERE lower(trim(p.company, ' ')) = lower(trim(every.company, ' '))), company) END AS company)
FROM every
