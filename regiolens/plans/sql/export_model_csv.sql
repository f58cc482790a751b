SELECT 'provinces' AS "table", CAST(count(*) AS BIGINT) AS "rows" FROM provinces
UNION ALL SELECT 'departments', count(*) FROM departments
UNION ALL SELECT 'schools', count(*) FROM schools
UNION ALL SELECT 'centres', count(*) FROM centres
UNION ALL SELECT 'levels', count(*) FROM levels
UNION ALL SELECT 'school_levels', count(*) FROM school_levels
UNION ALL SELECT 'population', count(*) FROM population
UNION ALL SELECT 'contacts', count(*) FROM contacts
