-- Per-user totals and flare rate over the whole log (users compared byte for byte).
SELECT user_id, count(*)::BIGINT AS total_predictions, count_if(prediction = 1)::BIGINT AS flare_count,
       (count_if(prediction = 1) / count(*))::DOUBLE AS flare_rate
FROM prediction_log GROUP BY user_id
