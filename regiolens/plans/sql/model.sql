-- The regional model as common table expressions over the raw register tables:
-- clean_centres, clean_schools, census_sections, flat_census, provinces,
-- departments (with lookup name and area), centres, schools, levels,
-- school_levels, population, contacts and department_places.
patch AS (
  SELECT nombre,
         max(value) FILTER (WHERE column_name = 'id_prov') AS id_prov,
         max(value) FILTER (WHERE column_name = 'provincia') AS provincia,
         max(value) FILTER (WHERE column_name = 'departamento') AS departamento,
         max(value) FILTER (WHERE column_name = 'mail') AS mail,
         max(value) FILTER (WHERE column_name = 'capacidad') AS capacidad
  FROM (SELECT DISTINCT nombre, column_name, value FROM centre_patches) GROUP BY nombre
),
centre_aliases AS (SELECT DISTINCT alias, canonical FROM place_aliases WHERE kind = 'centre_department'),
school_dept_aliases AS (SELECT DISTINCT alias, canonical FROM place_aliases WHERE kind = 'school_department'),
school_prov_aliases AS (SELECT DISTINCT alias, canonical FROM place_aliases WHERE kind = 'school_province'),
centres_patched AS (
  SELECT r.source, r.row_no, r.nombre,
         coalesce(p.id_prov, r.id_prov) AS id_prov,
         coalesce(p.provincia, r.provincia) AS provincia,
         coalesce(p.departamento, r.departamento) AS departamento,
         coalesce(p.mail, r.mail) AS mail,
         coalesce(p.capacidad, r.capacidad) AS capacidad
  FROM centre_rows r LEFT JOIN patch p ON r.nombre = p.nombre
),
centres_typed AS (
  SELECT CAST(row_number() OVER (ORDER BY source, row_no) - 1 AS BIGINT) AS centre_id,
         TRY_CAST(id_prov AS BIGINT) AS province_id,
         provincia AS province,
         CASE WHEN departamento IS NULL OR departamento IN ('0', '-', 's/d') THEN NULL
              ELSE lower(strip_accents(departamento)) END AS dep0,
         nombre AS name,
         mail,
         CASE WHEN TRY_CAST(trim(capacidad) AS DOUBLE) > 0
              THEN TRY_CAST(floor(TRY_CAST(trim(capacidad) AS DECIMAL(38, 18)) + 0.5) AS INTEGER) END AS capacity
  FROM centres_patched
),
clean_centres AS (
  SELECT centre_id, province_id, province, coalesce(a.canonical, dep0) AS department, name, mail, capacity
  FROM centres_typed LEFT JOIN centre_aliases a ON dep0 = a.alias
),
schools_folded AS (
  SELECT *, CASE WHEN starts_with(lower(strip_accents(departamento)), 'comuna') THEN 'ciudad autonoma de buenos aires'
                 ELSE lower(strip_accents(departamento)) END AS d0
  FROM school_rows WHERE comun = '1'
),
clean_schools AS (
  SELECT s.source, s.row_no, TRY_CAST(s.cueanexo AS BIGINT) AS school_id, s.nombre AS name,
         coalesce(pa.canonical, s.jurisdiccion) AS province,
         coalesce(da.canonical, s.d0) AS department,
         CASE WHEN nivel_inicial_maternal = '1' THEN 1 ELSE 0 END AS level_1,
         CASE WHEN nivel_inicial_infantes = '1' THEN 1 ELSE 0 END AS level_2,
         CASE WHEN primario = '1' THEN 1 ELSE 0 END AS level_3,
         CASE WHEN secundario = '1' THEN 1 ELSE 0 END AS level_4,
         CASE WHEN secundario_inet = '1' THEN 1 ELSE 0 END AS level_5,
         CASE WHEN snu = '1' THEN 1 ELSE 0 END AS level_6,
         CASE WHEN snu_inet = '1' THEN 1 ELSE 0 END AS level_7
  FROM schools_folded s
  LEFT JOIN school_prov_aliases pa ON s.jurisdiccion = pa.alias
  LEFT JOIN school_dept_aliases da ON s.d0 = da.alias
),
census_marked AS (
  SELECT *,
         max(CASE WHEN edad LIKE '%AREA #%' THEN row_no END)
           OVER (PARTITION BY source ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS hdr_row,
         min(CASE WHEN edad = 'RESUMEN' THEN row_no END) OVER (PARTITION BY source) AS cut
  FROM census_rows
),
census_sections AS (
  SELECT m.source, m.row_no, m.col_a, m.edad, m.poblacion, m.pct, m.acumulado_pct,
         h.edad AS area, h.poblacion AS area_name
  FROM census_marked m LEFT JOIN census_rows h ON h.source = m.source AND h.row_no = m.hdr_row
  WHERE m.cut IS NULL OR m.row_no < m.cut
),
census_kept AS (
  SELECT * FROM census_sections
  WHERE NOT (col_a IS NULL AND edad IS NULL AND poblacion IS NULL AND pct IS NULL AND acumulado_pct IS NULL)
    AND edad IS DISTINCT FROM 'Total' AND pct IS NOT NULL AND edad IS DISTINCT FROM 'Edad'
),
flat_census AS (
  SELECT area, lower(strip_accents(area_name)) AS department, TRY_CAST(edad AS INTEGER) AS age,
         TRY_CAST(poblacion AS BIGINT) AS population
  FROM census_kept WHERE substr(area, 8, 2) IS DISTINCT FROM '02'
  UNION ALL
  SELECT 'AREA # 02000' AS area, 'ciudad autonoma de buenos aires' AS department, TRY_CAST(edad AS INTEGER) AS age,
         CAST(sum(TRY_CAST(poblacion AS BIGINT)) AS BIGINT) AS population
  FROM census_kept WHERE substr(area, 8, 2) = '02' GROUP BY TRY_CAST(edad AS INTEGER)
),
provinces AS (SELECT DISTINCT province_id, province FROM clean_centres),
dept_members AS (
  SELECT DISTINCT area, department, TRY_CAST(substr(area, 8, 2) AS BIGINT) AS province_id FROM flat_census
),
dept_extras AS (SELECT DISTINCT department, CAST(province_id AS BIGINT) AS province_id FROM extra_departments),
departments_keyed AS (
  SELECT CAST(row_number() OVER (ORDER BY department, province_id, area) AS BIGINT) AS department_id,
         area, department AS department_key, province_id
  FROM dept_members
  UNION ALL
  SELECT CAST((SELECT count(*) FROM dept_members) + row_number() OVER (ORDER BY province_id, department) AS BIGINT),
         NULL, department, province_id
  FROM dept_extras
),
departments AS (
  SELECT department_id,
         array_to_string(list_transform(
           regexp_extract_all(department_key, '[\p{Lu}\p{Ll}\p{Lt}ºª]+|[^\p{Lu}\p{Ll}\p{Lt}ºª]+'),
           lambda t: upper(t[1]) || lower(t[2:])), '') AS department,
         province_id, department_key, area
  FROM departments_keyed
),
dept_lookup AS (
  SELECT department_key, province_id, min(department_id) AS department_id FROM departments_keyed GROUP BY 1, 2
),
centres AS (
  SELECT c.centre_id, c.name, c.capacity, l.department_id
  FROM clean_centres c LEFT JOIN dept_lookup l ON c.department = l.department_key AND c.province_id = l.province_id
),
schools_resolved AS (
  SELECT s.*, l.department_id
  FROM clean_schools s
  LEFT JOIN (SELECT d.department_key, p.province, min(d.department_id) AS department_id
             FROM departments_keyed d JOIN provinces p ON d.province_id = p.province_id GROUP BY ALL) l
    ON s.department = l.department_key AND s.province = l.province
),
schools AS (SELECT DISTINCT school_id, name, department_id FROM schools_resolved),
levels AS (
  SELECT * FROM (VALUES
    (1, 'Nivel inicial - Jardín Maternal'), (2, 'Nivel inicial - Jardín de Infantes'), (3, 'Primario'),
    (4, 'Secundario'), (5, 'Secundario - INET'), (6, 'SNU'), (7, 'SNU - INET')) AS t(level_id, name)
),
school_levels AS (
  SELECT DISTINCT school_id, level_id FROM (
    SELECT school_id, 1 AS level_id FROM clean_schools WHERE level_1 = 1 UNION ALL
    SELECT school_id, 2 FROM clean_schools WHERE level_2 = 1 UNION ALL
    SELECT school_id, 3 FROM clean_schools WHERE level_3 = 1 UNION ALL
    SELECT school_id, 4 FROM clean_schools WHERE level_4 = 1 UNION ALL
    SELECT school_id, 5 FROM clean_schools WHERE level_5 = 1 UNION ALL
    SELECT school_id, 6 FROM clean_schools WHERE level_6 = 1 UNION ALL
    SELECT school_id, 7 FROM clean_schools WHERE level_7 = 1)
),
population AS (
  SELECT f.age, d.department_id, CAST(sum(f.population) AS BIGINT) AS population
  FROM flat_census f LEFT JOIN departments_keyed d ON f.area = d.area
  GROUP BY f.age, d.department_id
),
contacts AS (
  SELECT centre_id, unnest(CASE WHEN len(m) = 0 THEN [NULL] ELSE m END) AS email
  FROM (SELECT centre_id,
               regexp_extract_all(coalesce(mail, ''), '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}') AS m
        FROM clean_centres)
),
department_places AS (
  SELECT d.department_id, d.province_id, p.province, d.department
  FROM departments d JOIN provinces p ON d.province_id = p.province_id
)
