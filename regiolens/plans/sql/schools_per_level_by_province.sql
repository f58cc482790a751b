SELECT p.province, CAST(l.level_id AS INTEGER) AS level_id, lv.name AS level_name,
       CAST(count(DISTINCT s.school_id) AS BIGINT) AS schools
FROM schools s JOIN departments d ON s.department_id = d.department_id
JOIN provinces p ON d.province_id = p.province_id
JOIN school_levels l ON l.school_id = s.school_id
JOIN levels lv ON lv.level_id = l.level_id
GROUP BY p.province, l.level_id, lv.name
