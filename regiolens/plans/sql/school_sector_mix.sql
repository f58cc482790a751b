WITH r AS (
  SELECT DISTINCT coalesce(pa.canonical, s.jurisdiccion) AS province,
         CASE WHEN s.sector IN ('', ' ') THEN NULL ELSE s.sector END AS sector,
         CASE WHEN s.ambito IN ('', ' ') THEN NULL ELSE s.ambito END AS setting,
         TRY_CAST(s.cueanexo AS BIGINT) AS school_id
  FROM school_rows s LEFT JOIN school_prov_aliases pa ON s.jurisdiccion = pa.alias
  WHERE s.comun = '1'),
tot AS (SELECT province, count(DISTINCT school_id) AS total FROM r GROUP BY 1)
SELECT r.province, r.sector, r.setting, CAST(count(*) AS BIGINT) AS schools,
       CAST(count(*) AS DOUBLE) / CAST(any_value(tot.total) AS DOUBLE) AS share
FROM r JOIN tot ON r.province IS NOT DISTINCT FROM tot.province
GROUP BY r.province, r.sector, r.setting
