SELECT name, province_id, department, CAST(count(*) AS BIGINT) AS centres, min(centre_id) AS first_centre_id
FROM clean_centres GROUP BY name, province_id, department HAVING count(*) >= 2
