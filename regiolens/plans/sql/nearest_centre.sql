WITH cells AS (
  SELECT row_number() OVER (ORDER BY r.source, r.row_no) - 1 AS centre_id,
         TRY_CAST(trim(coalesce(lat.value, r.latitud)) AS DOUBLE) AS lat, TRY_CAST(trim(coalesce(lon.value, r.longitud)) AS DOUBLE) AS lon
  FROM centre_rows r
  LEFT JOIN centre_patches lat ON lat.nombre = r.nombre AND lat.column_name = 'latitud'
  LEFT JOIN centre_patches lon ON lon.nombre = r.nombre AND lon.column_name = 'longitud'),
placed AS (SELECT * FROM cells WHERE lat <> 0 AND lon <> 0 AND abs(lat) <= 90 AND abs(lon) <= 180),
pairs AS (
  SELECT a.centre_id, b.centre_id AS other,
         2 * 6371 * asin(sqrt(least(1, sin(radians(b.lat - a.lat) / 2) ** 2
                                       + cos(radians(a.lat)) * cos(radians(b.lat)) * sin(radians(b.lon - a.lon) / 2) ** 2))) AS km
  FROM placed a LEFT JOIN placed b ON a.centre_id <> b.centre_id)
SELECT centre_id, arg_min(other, (km, other)) AS nearest_id, min(km) AS distance_km FROM pairs GROUP BY centre_id
