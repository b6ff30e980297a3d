SELECT salesperson, current_step, count(*) AS open_tasks,
       count(*) FILTER (WHERE due_at < TIMESTAMP '2024-09-30 00:00:00') AS overdue_tasks
FROM open_tasks GROUP BY ALL
