SELECT source, row_no, school_id, name, province, department, level_1, level_2, level_3, level_4, level_5, level_6, level_7 FROM clean_schools
