SELECT dp.province, dp.department,
       CAST(coalesce(s.n, 0) AS BIGINT) AS schools,
       CAST(coalesce(c.n, 0) AS BIGINT) AS centres,
       CAST(coalesce(p.n, 0) AS BIGINT) AS population
FROM department_places dp
LEFT JOIN (SELECT department_id, count(*) AS n FROM schools WHERE department_id IS NOT NULL GROUP BY 1) s
  ON s.department_id = dp.department_id
LEFT JOIN (SELECT department_id, count(*) AS n FROM centres WHERE department_id IS NOT NULL GROUP BY 1) c
  ON c.department_id = dp.department_id
LEFT JOIN (SELECT department_id, sum(population) AS n FROM population WHERE department_id IS NOT NULL GROUP BY 1) p
  ON p.department_id = dp.department_id
ORDER BY schools DESC, centres DESC, province, department
