-- Daily counts by exact risk level over the whole log, on the UTC date of ts.
SELECT CAST(timezone('UTC', ts) AS DATE) AS date, count(*)::BIGINT AS total_predictions,
       count_if(risk_level = 'high')::BIGINT AS high_risk_count,
       count_if(risk_level = 'moderate')::BIGINT AS moderate_risk_count,
       count_if(risk_level = 'low')::BIGINT AS low_risk_count,
       count_if(prediction = 1)::BIGINT AS flare_count
FROM prediction_log GROUP BY 1
