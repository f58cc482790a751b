SELECT school_id, CAST(count(*) AS BIGINT) AS variants FROM schools GROUP BY school_id HAVING count(*) > 1
