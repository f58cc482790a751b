WITH opened AS (
  SELECT row_number() OVER (ORDER BY r.source, r.row_no) - 1 AS centre_id, coalesce(p.value, r.anio_inicio) AS cell
  FROM centre_rows r LEFT JOIN centre_patches p ON p.nombre = r.nombre AND p.column_name = 'anio_inicio'),
dated AS (
  SELECT centre_id, department_id, CAST(cell AS INTEGER) AS opening_year FROM opened JOIN centres USING (centre_id)
  WHERE regexp_full_match(cell, '[0-9]{4}') AND department_id IS NOT NULL)
SELECT a.centre_id, a.opening_year, arg_min(b.centre_id, (-b.opening_year, b.centre_id)) AS previous_id, max(b.opening_year) AS previous_year
FROM dated a LEFT JOIN dated b ON a.department_id = b.department_id AND b.opening_year < a.opening_year
GROUP BY ALL
