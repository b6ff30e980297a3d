WITH jobs AS (
    SELECT DISTINCT job_id, step, epoch_us(end_time) / 1e6 - epoch_us(start_time) / 1e6 AS seconds FROM run_log WHERE end_time IS NOT NULL
), written AS (
    SELECT job_id, run_id, sum(rows_written)::bigint AS rows_written FROM (SELECT DISTINCT * FROM run_writes) GROUP BY ALL
)
SELECT job_id, run_id, step, round(seconds, 6) AS seconds, rows_written,
       CASE WHEN seconds <> 0 THEN rows_written / round(seconds, 6) END AS rows_per_second
FROM jobs LEFT JOIN written USING (job_id)
