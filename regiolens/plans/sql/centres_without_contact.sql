SELECT dp.province, dp.department, CAST(count(*) AS BIGINT) AS centres,
       CAST(count(*) FILTER (WHERE NOT coalesce(m.has_mail, false)) AS BIGINT) AS centres_without_email
FROM centres c JOIN department_places dp ON c.department_id = dp.department_id
LEFT JOIN (SELECT centre_id, bool_or(email IS NOT NULL) AS has_mail FROM contacts GROUP BY 1) m ON m.centre_id = c.centre_id
GROUP BY dp.department_id, dp.province, dp.department
