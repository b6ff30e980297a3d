SELECT step, CAST(trunc(epoch_us(end_time - start_time) / 1000000.0) AS BIGINT) AS seconds
FROM run_log
ORDER BY start_time
