SELECT CASE p.province WHEN 'Tierra del Fuego, Antártida e Islas del Atlántico Sur' THEN 'Tierra del Fuego'
                  WHEN 'Ciudad Autónoma de Buenos Aires' THEN 'CABA' ELSE p.province END AS province,
       CAST(coalesce(sum(x.n), 0) AS BIGINT) AS centres
FROM provinces p
LEFT JOIN (SELECT d.province_id, count(*) AS n FROM centres c JOIN departments d ON c.department_id = d.department_id
           GROUP BY 1) x ON x.province_id = p.province_id
GROUP BY p.province
ORDER BY centres DESC, province
