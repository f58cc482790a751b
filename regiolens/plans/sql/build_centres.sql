SELECT centre_id, name, capacity, department_id FROM centres
