SELECT centre_id, province_id, province, department, name, mail, capacity FROM clean_centres
