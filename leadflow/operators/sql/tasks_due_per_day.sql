SELECT CAST(due_at AS DATE) AS due_date, current_step, count(*) AS tasks
FROM open_tasks GROUP BY ALL
