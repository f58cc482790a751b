WITH groups(level_group, youngest, oldest) AS (VALUES ('Jardines', 3, 5), ('Primarias', 6, 12), ('Secundarios', 13, 18)),
offered AS (
  SELECT s.department_id, CASE WHEN l.level_id IN (1, 2) THEN 'Jardines' WHEN l.level_id = 3 THEN 'Primarias'
                               WHEN l.level_id IN (4, 5) THEN 'Secundarios' END AS level_group, count(*) AS offerings
  FROM schools s JOIN school_levels l ON s.school_id = l.school_id GROUP BY ALL),
children AS (
  SELECT n.department_id, g.level_group, CAST(y.years AS INTEGER) AS years_ahead,
         CAST(coalesce(sum(n.population) FILTER (WHERE n.age + y.years BETWEEN g.youngest AND g.oldest), 0) AS BIGINT) AS children
  FROM population n, groups g, range(4) y(years) GROUP BY ALL)
SELECT p.province, p.department, c.level_group, c.years_ahead, c.children, coalesce(o.offerings, 0) AS offerings,
       CASE WHEN o.offerings > 0 THEN c.children / CAST(o.offerings AS DOUBLE) END AS children_per_offering
FROM department_places p JOIN children c ON c.department_id = p.department_id
LEFT JOIN offered o ON o.department_id = p.department_id AND o.level_group = c.level_group
