SELECT *, CASE WHEN created_at IS NULL THEN 'null_created_at' ELSE 'null_company' END AS problem
FROM leads
WHERE created_at IS NULL OR company IS NULL
