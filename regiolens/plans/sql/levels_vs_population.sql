SELECT dp.province, dp.department,
       CAST(coalesce(o.kc, 0) AS BIGINT) AS kindergartens, CAST(b.kp AS BIGINT) AS kindergarten_pop,
       CAST(coalesce(o.pc, 0) AS BIGINT) AS primaries, CAST(b.pp AS BIGINT) AS primary_pop,
       CAST(coalesce(o.sc, 0) AS BIGINT) AS secondaries, CAST(b.sp AS BIGINT) AS secondary_pop
FROM department_places dp
JOIN (SELECT department_id,
             coalesce(sum(CASE WHEN age BETWEEN 3 AND 5 THEN population ELSE 0 END), 0) AS kp,
             coalesce(sum(CASE WHEN age BETWEEN 6 AND 12 THEN population ELSE 0 END), 0) AS pp,
             coalesce(sum(CASE WHEN age BETWEEN 13 AND 18 THEN population ELSE 0 END), 0) AS sp
      FROM population WHERE department_id IS NOT NULL GROUP BY 1) b ON b.department_id = dp.department_id
LEFT JOIN (SELECT e.department_id,
                  count(*) FILTER (WHERE l.level_id IN (1, 2)) AS kc,
                  count(*) FILTER (WHERE l.level_id = 3) AS pc,
                  count(*) FILTER (WHERE l.level_id IN (4, 5)) AS sc
           FROM schools e JOIN school_levels l ON e.school_id = l.school_id
           WHERE e.department_id IS NOT NULL GROUP BY 1) o ON o.department_id = dp.department_id
ORDER BY province, primaries DESC, department
