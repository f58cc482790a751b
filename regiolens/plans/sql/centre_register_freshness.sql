WITH p AS (
  SELECT r.nombre,
         coalesce(max(x.value) FILTER (WHERE x.column_name = 'provincia'), any_value(r.provincia)) AS province,
         coalesce(max(x.value) FILTER (WHERE x.column_name = 'actualizacion'), any_value(r.actualizacion)) AS act,
         coalesce(max(x.value) FILTER (WHERE x.column_name = 'anio_inicio'), any_value(r.anio_inicio)) AS ini
  FROM centre_rows r LEFT JOIN (SELECT DISTINCT * FROM centre_patches) x ON r.nombre = x.nombre
  GROUP BY r.source, r.row_no, r.nombre),
y AS (
  SELECT province,
         CASE WHEN regexp_full_match(act, '\s*\d{4}\s*')
              THEN TRY_CAST(trim(act) AS INTEGER) END AS updated_year,
         CASE WHEN regexp_full_match(ini, '\s*\d{4}\s*')
              THEN TRY_CAST(trim(ini) AS INTEGER) END AS opened_year
  FROM p),
g AS (
  SELECT province, updated_year, CAST(count(*) AS BIGINT) AS centres, CAST(count(opened_year) AS BIGINT) AS with_opening_year
  FROM y GROUP BY province, updated_year)
SELECT province, updated_year, centres,
       CAST(centres AS DOUBLE) / CAST(sum(centres) OVER (PARTITION BY province) AS DOUBLE) AS share,
       with_opening_year
FROM g
