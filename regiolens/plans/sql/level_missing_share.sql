WITH m AS (
  SELECT count(*) AS n,
         sum((CASE WHEN nivel_inicial_maternal IS NULL OR nivel_inicial_maternal IN ('', ' ') THEN 1 ELSE 0 END)
           + (CASE WHEN nivel_inicial_infantes IS NULL OR nivel_inicial_infantes IN ('', ' ') THEN 1 ELSE 0 END)
           + (CASE WHEN primario IS NULL OR primario IN ('', ' ') THEN 1 ELSE 0 END)
           + (CASE WHEN secundario IS NULL OR secundario IN ('', ' ') THEN 1 ELSE 0 END)
           + (CASE WHEN secundario_inet IS NULL OR secundario_inet IN ('', ' ') THEN 1 ELSE 0 END)
           + (CASE WHEN snu IS NULL OR snu IN ('', ' ') THEN 1 ELSE 0 END)
           + (CASE WHEN snu_inet IS NULL OR snu_inet IN ('', ' ') THEN 1 ELSE 0 END)) AS missing
  FROM school_rows)
SELECT CAST(coalesce(missing, 0) AS BIGINT) AS missing_cells, CAST(7 * n AS BIGINT) AS total_cells,
       CASE WHEN n = 0 THEN NULL ELSE CAST(missing AS DOUBLE) / CAST(7 * n AS DOUBLE) END AS share,
       printf('%.2f%%', 100.0 * CAST(missing AS DOUBLE) / CAST(7 * n AS DOUBLE)) AS share_text
FROM m
