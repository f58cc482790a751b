WITH lv AS (SELECT school_id, count(*) AS levels_offered FROM school_levels GROUP BY school_id),
sp AS (
  SELECT DISTINCT p.province, s.school_id
  FROM schools s JOIN departments d ON s.department_id = d.department_id
  JOIN provinces p ON d.province_id = p.province_id)
SELECT sp.province, CAST(lv.levels_offered AS INTEGER) AS levels_offered, CAST(count(*) AS BIGINT) AS schools
FROM sp JOIN lv ON sp.school_id = lv.school_id
GROUP BY sp.province, lv.levels_offered
