WITH flares AS (
  SELECT user_id, ts, probability, id,
         lag(ts) OVER (PARTITION BY user_id ORDER BY ts, id) AS before
  FROM prediction_log
  WHERE prediction = 1
), numbered AS (
  SELECT *, sum(CASE WHEN before IS NULL OR ts - before >= INTERVAL 7 DAY THEN 1 ELSE 0 END)
              OVER (PARTITION BY user_id ORDER BY ts, id ROWS UNBOUNDED PRECEDING) AS session
  FROM flares
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS flares, max(probability) AS peak_probability
FROM numbered
GROUP BY user_id, session
