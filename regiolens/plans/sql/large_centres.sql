SELECT p.province, d.department, CAST(coalesce(sum(b.n), 0) AS BIGINT) AS large_centres
FROM departments d
LEFT JOIN provinces p ON d.province_id = p.province_id
LEFT JOIN (SELECT department_id, count(*) FILTER (WHERE capacity > 100) AS n
           FROM centres WHERE department_id IS NOT NULL GROUP BY 1) b ON b.department_id = d.department_id
GROUP BY p.province, d.department
ORDER BY province, large_centres DESC, department
