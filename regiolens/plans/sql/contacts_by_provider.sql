SELECT provider, CAST(count(DISTINCT centre_id) AS BIGINT) AS centres, CAST(count(*) AS BIGINT) AS addresses
FROM (SELECT centre_id, lower(split_part(split_part(email, '@', 2), '.', 1)) AS provider
      FROM contacts WHERE email IS NOT NULL AND email <> '') GROUP BY provider
