SELECT lead_id, created_at, handoff_link FROM open_tasks
