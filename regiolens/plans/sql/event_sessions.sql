WITH marked AS (
  SELECT *, ts <= lag(ts) OVER (PARTITION BY user_id ORDER BY ts) + INTERVAL 6 HOURS AS close
  FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
numbered AS (
  SELECT *, count(*) FILTER (WHERE close IS NOT TRUE) OVER (PARTITION BY user_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session
  FROM marked)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(DISTINCT event_id) AS events
FROM numbered GROUP BY user_id, session
