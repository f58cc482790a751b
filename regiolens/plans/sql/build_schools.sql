SELECT school_id, name, department_id FROM schools
