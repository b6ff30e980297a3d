SELECT DISTINCT job_id, step, start_time FROM run_log WHERE end_time IS NULL
