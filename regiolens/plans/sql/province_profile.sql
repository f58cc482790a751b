SELECT province, CAST(count(*) AS BIGINT) AS departments, CAST(sum(schools) AS BIGINT) AS schools,
       CAST(sum(centres) AS BIGINT) AS centres, CAST(sum(population) AS BIGINT) AS population,
       CASE WHEN sum(population) = 0 THEN NULL ELSE CAST(sum(schools) AS DOUBLE) * 1000.0 / CAST(sum(population) AS DOUBLE) END AS schools_per_1000,
       CASE WHEN sum(population) = 0 THEN NULL ELSE CAST(sum(centres) AS DOUBLE) * 1000.0 / CAST(sum(population) AS DOUBLE) END AS centres_per_1000
FROM @query(department_profile) AS t GROUP BY province
