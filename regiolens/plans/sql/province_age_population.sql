SELECT p.province, CAST(x.age AS INTEGER) AS age, CAST(sum(x.population) AS BIGINT) AS population
FROM population x JOIN departments d ON x.department_id = d.department_id
JOIN provinces p ON d.province_id = p.province_id
GROUP BY p.province, x.age
