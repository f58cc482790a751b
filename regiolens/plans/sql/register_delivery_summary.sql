WITH base AS (
  SELECT source, CAST(count(*) AS BIGINT) AS "rows", CAST(count(DISTINCT row_no) AS BIGINT) AS distinct_rows,
         CAST(count(*) FILTER (WHERE comun = '1') AS BIGINT) AS ordinary_rows
  FROM school_rows GROUP BY source),
um AS (SELECT source, count(*) FILTER (WHERE department_id IS NULL) AS n FROM schools_resolved GROUP BY source)
SELECT base.source, base."rows", base.distinct_rows, base."rows" - base.distinct_rows AS repeated_rows,
       base.ordinary_rows, CAST(coalesce(um.n, 0) AS BIGINT) AS unmatched_rows
FROM base LEFT JOIN um ON base.source = um.source
