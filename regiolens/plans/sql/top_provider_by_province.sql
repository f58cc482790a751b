WITH pc AS (
  SELECT DISTINCT dp.province, lower(split_part(split_part(k.email, '@', 2), '.', 1)) AS provider, k.centre_id
  FROM contacts k JOIN centres c ON k.centre_id = c.centre_id
  JOIN department_places dp ON dp.department_id = c.department_id
  WHERE k.email IS NOT NULL AND k.email <> ''),
cnt AS (SELECT province, provider, count(*) AS n FROM pc GROUP BY 1, 2),
mx AS (SELECT province, max(n) AS m FROM cnt GROUP BY 1)
SELECT cnt.province, cnt.provider, CAST(cnt.n AS BIGINT) AS centres
FROM cnt JOIN mx ON cnt.province IS NOT DISTINCT FROM mx.province AND cnt.n = mx.m
