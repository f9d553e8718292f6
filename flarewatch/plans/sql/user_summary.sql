-- Per-user totals and flare rate over the 30-day window.
SELECT user_id, count(*)::BIGINT AS total_predictions, count_if(prediction = 1)::BIGINT AS flare_count,
       (count_if(prediction = 1) / count(*))::DOUBLE AS flare_rate
FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
GROUP BY user_id
