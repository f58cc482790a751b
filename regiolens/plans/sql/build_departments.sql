SELECT department_id, department, province_id FROM departments
