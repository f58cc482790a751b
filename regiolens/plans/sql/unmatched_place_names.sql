SELECT 'schools' AS register, province, department, CAST(count(*) AS BIGINT) AS "rows"
FROM schools_resolved WHERE department_id IS NULL GROUP BY province, department
UNION ALL
SELECT 'centres' AS register, c.province, c.department, CAST(count(*) AS BIGINT) AS "rows"
FROM clean_centres c LEFT JOIN dept_lookup l ON c.department = l.department_key AND c.province_id = l.province_id
WHERE l.department_id IS NULL GROUP BY c.province, c.department
