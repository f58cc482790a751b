WITH school_mail AS (
  SELECT DISTINCT TRY_CAST(cueanexo AS BIGINT) AS school_id,
         lower(unnest(regexp_extract_all(mail, '[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}'))) AS email
  FROM school_rows WHERE comun = '1'),
centre_mail AS (
  SELECT DISTINCT c.centre_id, lower(k.email) AS email, c.department_id
  FROM contacts k JOIN centres c ON k.centre_id = c.centre_id WHERE k.email IS NOT NULL),
uses AS (
  SELECT email, centre_id, NULL AS school_id, department_id FROM centre_mail
  UNION ALL
  SELECT m.email, NULL, m.school_id, s.department_id FROM school_mail m LEFT JOIN schools s ON m.school_id = s.school_id)
SELECT email, count(DISTINCT centre_id) AS centres, count(DISTINCT school_id) AS schools,
       count(DISTINCT department_id) AS departments
FROM uses GROUP BY email
