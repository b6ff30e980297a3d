SELECT lead_id, created_at, completion_link FROM open_tasks
