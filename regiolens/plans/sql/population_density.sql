WITH surfaces AS (
  SELECT CASE WHEN substr(area, 8, 2) = '02' THEN 'AREA # 02000' ELSE area END AS area,
         CASE WHEN TRY_CAST(trim(surface_km2) AS DOUBLE) > 0 AND isfinite(TRY_CAST(trim(surface_km2) AS DOUBLE))
              THEN TRY_CAST(trim(surface_km2) AS DOUBLE) END AS km2
  FROM area_surfaces),
summed AS (SELECT area, CASE WHEN count(km2) = count(*) THEN sum(km2) END AS surface_km2 FROM surfaces GROUP BY area),
people AS (SELECT department_id, CAST(sum(population) AS BIGINT) AS population FROM population GROUP BY department_id)
SELECT p.province, p.department, n.population, s.surface_km2, n.population / s.surface_km2 AS density
FROM department_places p JOIN people n ON p.department_id = n.department_id
JOIN departments_keyed k ON k.department_id = p.department_id LEFT JOIN summed s ON s.area = k.area
