SELECT lead_id, created_at, current_step, due_at, step_name, instruction FROM open_tasks
