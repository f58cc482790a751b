WITH pc AS (
  SELECT DISTINCT c.department_id, lower(split_part(split_part(k.email, '@', 2), '.', 1)) AS provider, k.centre_id
  FROM contacts k JOIN centres c ON k.centre_id = c.centre_id
  WHERE k.email IS NOT NULL AND k.email <> '' AND c.department_id IS NOT NULL),
cnt AS (SELECT department_id, provider, count(*) AS n FROM pc GROUP BY 1, 2),
mx AS (SELECT department_id, max(n) AS m FROM cnt GROUP BY 1)
SELECT dp.province, dp.department, cnt.provider
FROM cnt JOIN mx ON cnt.department_id = mx.department_id AND cnt.n = mx.m
JOIN department_places dp ON dp.department_id = cnt.department_id
ORDER BY province, department, provider
