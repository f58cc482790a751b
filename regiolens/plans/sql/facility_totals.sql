WITH named AS (SELECT DISTINCT department_id, province, department FROM department_places WHERE province IS NOT NULL),
places AS (
  SELECT 'country' AS scope, NULL AS province, NULL AS department
  UNION ALL SELECT DISTINCT 'province', province, NULL FROM provinces WHERE province IS NOT NULL
  UNION ALL SELECT DISTINCT 'department', province, department FROM named),
members AS (
  SELECT DISTINCT p.*, n.department_id FROM places p LEFT JOIN named n
  ON p.scope = 'country' OR p.province = n.province AND (p.scope = 'province' OR p.department IS NOT DISTINCT FROM n.department)),
measures AS (
  SELECT scope, m.province, m.department, CAST(coalesce(sum(c.n), 0) AS BIGINT) AS centres, CAST(coalesce(sum(p.n), 0) AS BIGINT) AS population
  FROM members m
  LEFT JOIN (SELECT department_id, count(*) AS n FROM centres GROUP BY 1) c USING (department_id)
  LEFT JOIN (SELECT department_id, sum(population) AS n FROM population GROUP BY 1) p USING (department_id)
  GROUP BY ALL),
offers AS (
  SELECT school_id, department_id, NULL AS level_id FROM schools
  UNION ALL SELECT school_id, department_id, level_id FROM schools JOIN school_levels USING (school_id)),
counts AS (
  SELECT scope, m.province, m.department, level_id, count(DISTINCT school_id) AS schools
  FROM members m JOIN offers USING (department_id) GROUP BY ALL)
SELECT m.scope, m.province, m.department, l.level_id, coalesce(c.schools, 0) AS schools, m.centres, m.population
FROM measures m CROSS JOIN (SELECT level_id FROM levels UNION ALL SELECT NULL) l
LEFT JOIN counts c ON c.scope = m.scope AND c.province IS NOT DISTINCT FROM m.province
  AND c.department IS NOT DISTINCT FROM m.department AND c.level_id IS NOT DISTINCT FROM l.level_id
