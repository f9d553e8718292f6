-- Overview of the 30 days before 2026-01-01 00:00 UTC.
SELECT count(*)::BIGINT AS total_predictions,
       coalesce(avg(CASE WHEN prediction = 1 THEN 1.0 ELSE 0.0 END), 0.0)::DOUBLE AS flare_rate,
       count_if(risk_level = 'high')::BIGINT AS high_risk_count,
       coalesce(avg(confidence), 0.0)::DOUBLE AS avg_confidence,
       30::INTEGER AS period_days
FROM prediction_log
WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
