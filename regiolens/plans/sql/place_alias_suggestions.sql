WITH unmatched AS (SELECT * FROM @query(unmatched_place_names) AS t),
near AS (
  SELECT DISTINCT u.register, u.province, u.department, p.province AS suggested_province, d.department_key AS suggested_department,
         levenshtein(u.department, d.department_key) AS distance
  FROM unmatched u JOIN provinces p ON lower(strip_accents(u.province)) = lower(strip_accents(p.province))
  JOIN departments_keyed d ON d.province_id = p.province_id
  WHERE levenshtein(u.department, d.department_key) <= 2),
best AS (SELECT * FROM near QUALIFY distance = min(distance) OVER (PARTITION BY register, province, department))
SELECT u.register, u.province, u.department, u.rows, b.suggested_province, b.suggested_department,
       CAST(b.distance AS INTEGER) AS distance
FROM unmatched u LEFT JOIN best b
  ON u.register = b.register AND u.province = b.province AND u.department = b.department
