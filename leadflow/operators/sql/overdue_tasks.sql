SELECT lead_id, current_step, due_at, salesperson,
       CAST(trunc(epoch_us(TIMESTAMP '2024-09-30 00:00:00' - due_at) / 3600000000.0) AS BIGINT) AS hours_overdue
FROM open_tasks WHERE due_at < TIMESTAMP '2024-09-30 00:00:00'
