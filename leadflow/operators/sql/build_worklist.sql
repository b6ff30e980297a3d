SELECT lead_id, company, contact_name, email, phone, description, country, coordinator, salesperson,
       current_step, due_at, step_name, instruction, lead_type, final_status, source, region, product,
       handoff_link, completion_link
FROM open_tasks
