SELECT 'leads' AS table_name, 'null_lead_id' AS check_name, count(*) FILTER (WHERE lead_id IS NULL) AS rows FROM leads
UNION ALL SELECT 'leads', 'null_created_at', count(*) FILTER (WHERE created_at IS NULL) FROM leads
UNION ALL SELECT 'leads', 'null_company', count(*) FILTER (WHERE company IS NULL) FROM leads
UNION ALL SELECT 'leads', 'repeated_row', (SELECT count(*) FROM leads) - (SELECT count(*) FROM (SELECT DISTINCT * FROM leads))
UNION ALL SELECT 'leads', 'untracked_type', count(*) FILTER (WHERE lead_type IS NULL OR lead_type NOT IN ('NBD-IN', 'NBD-OUT', 'NBD-CRR-IN', 'NBD-CRR-OUT', 'CRR-NG')) FROM leads
UNION ALL SELECT 'responses', 'null_lead_id', count(*) FILTER (WHERE lead_id IS NULL) FROM responses
UNION ALL SELECT 'responses', 'null_responded_at', count(*) FILTER (WHERE responded_at IS NULL) FROM responses
UNION ALL SELECT 'responses', 'ignored_step', count(*) FILTER (WHERE step IS NULL OR step NOT IN ('LC1', 'LC3', 'LC4')) FROM responses
UNION ALL SELECT 'responses', 'repeated_row', (SELECT count(*) FROM responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM responses))
UNION ALL SELECT 'stage2_responses', 'null_lead_id', count(*) FILTER (WHERE lead_id IS NULL) FROM stage2_responses
UNION ALL SELECT 'stage2_responses', 'null_responded_at', count(*) FILTER (WHERE responded_at IS NULL) FROM stage2_responses
UNION ALL SELECT 'stage2_responses', 'repeated_row', (SELECT count(*) FROM stage2_responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stage2_responses))
