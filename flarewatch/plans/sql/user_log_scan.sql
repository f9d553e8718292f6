-- The busiest user's windowed predictions, newest first.
WITH u AS (SELECT user_id FROM prediction_log GROUP BY user_id ORDER BY count(*) DESC, user_id ASC LIMIT 1)
SELECT row_number() OVER (ORDER BY ts DESC, id DESC)::INTEGER AS position, id, ts, prediction, probability, confidence, risk_level
FROM prediction_log
WHERE user_id = (SELECT user_id FROM u) AND ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
