-- Daily summary after publishing the latest recorded run: its UTC date takes the run's accuracy and time.
WITH rec AS (
  SELECT CAST(timezone('UTC', trained_at) AS DATE) AS date, coalesce(accuracy, 0.0) AS model_accuracy,
         trained_at AS updated_at
  FROM model_runs ORDER BY trained_at DESC, run_id DESC LIMIT 1
)
SELECT coalesce(rec.date, s.date) AS date,
       CASE WHEN rec.date IS NOT NULL THEN rec.model_accuracy ELSE s.model_accuracy END AS model_accuracy,
       CASE WHEN rec.date IS NOT NULL THEN rec.updated_at ELSE s.updated_at END AS updated_at,
       coalesce(s.total_predictions, 0)::BIGINT AS total_predictions,
       coalesce(s.high_risk_count, 0)::BIGINT AS high_risk_count,
       coalesce(s.moderate_risk_count, 0)::BIGINT AS moderate_risk_count,
       coalesce(s.low_risk_count, 0)::BIGINT AS low_risk_count
FROM daily_summary s FULL OUTER JOIN rec ON s.date = rec.date
