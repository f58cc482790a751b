SELECT dp.province, CAST(count(*) AS BIGINT) AS centres, CAST(count(c.capacity) AS BIGINT) AS known_capacity,
       CAST(sum(c.capacity) AS BIGINT) AS total_capacity, CAST(quantile_cont(c.capacity, 0.5) AS DOUBLE) AS median_capacity
FROM centres c JOIN department_places dp ON c.department_id = dp.department_id
GROUP BY dp.province
