SELECT area, lower(strip_accents(arg_min(area_name, row_no))) AS department,
       CAST(coalesce(sum(TRY_CAST(poblacion AS BIGINT)) FILTER (
         WHERE NOT (col_a IS NULL AND edad IS NULL AND poblacion IS NULL AND pct IS NULL AND acumulado_pct IS NULL)
           AND edad IS DISTINCT FROM 'Total' AND pct IS NOT NULL AND edad IS DISTINCT FROM 'Edad'), 0) AS BIGINT) AS kept_population,
       CAST(arg_min(TRY_CAST(poblacion AS BIGINT), row_no) FILTER (WHERE edad = 'Total') AS BIGINT) AS total_population,
       CAST(arg_min(TRY_CAST(poblacion AS BIGINT), row_no) FILTER (WHERE edad = 'Total') AS BIGINT)
         - CAST(coalesce(sum(TRY_CAST(poblacion AS BIGINT)) FILTER (
         WHERE NOT (col_a IS NULL AND edad IS NULL AND poblacion IS NULL AND pct IS NULL AND acumulado_pct IS NULL)
           AND edad IS DISTINCT FROM 'Total' AND pct IS NOT NULL AND edad IS DISTINCT FROM 'Edad'), 0) AS BIGINT) AS difference
FROM census_sections WHERE area IS NOT NULL GROUP BY area
