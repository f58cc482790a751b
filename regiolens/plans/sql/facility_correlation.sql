WITH rated AS (
  SELECT segment, schools_per_1000 AS x, centres_per_1000 AS y FROM @query(per_capita_rates) AS t
  WHERE schools_per_1000 IS NOT NULL AND centres_per_1000 IS NOT NULL),
points AS (SELECT * FROM rated UNION ALL SELECT 'all', x, y FROM rated),
ranked AS (
  SELECT *, rank() OVER (PARTITION BY segment ORDER BY x) + (count(*) OVER (PARTITION BY segment, x) - 1) / 2.0 AS rx,
         rank() OVER (PARTITION BY segment ORDER BY y) + (count(*) OVER (PARTITION BY segment, y) - 1) / 2.0 AS ry
  FROM points)
SELECT segment, count(*) AS departments,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(y, x) END AS correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(ry, rx) END AS rank_correlation,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_slope(y, x) END AS slope,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN regr_intercept(y, x) END AS intercept
FROM ranked GROUP BY segment
