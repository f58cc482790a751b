WITH per_age AS (SELECT * FROM @query(province_age_population) AS a),
groups AS (
  SELECT province, CAST(floor(age / 5) * 5 AS INTEGER) AS group_start, CAST(sum(population) AS BIGINT) AS population
  FROM per_age GROUP BY 1, 2)
SELECT province, group_start,
       CAST(group_start AS VARCHAR) || '-' || CAST(group_start + 4 AS VARCHAR) AS age_group,
       population,
       CASE WHEN sum(population) OVER (PARTITION BY province) = 0 THEN NULL
            ELSE CAST(population AS DOUBLE) / CAST(sum(population) OVER (PARTITION BY province) AS DOUBLE) END AS share
FROM groups
