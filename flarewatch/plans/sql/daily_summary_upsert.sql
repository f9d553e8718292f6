-- Summary after upserting each training day's latest accuracy.
WITH inc AS (
  SELECT CAST(timezone('UTC', trained_at) AS DATE) AS date,
         arg_max(accuracy, (trained_at, run_id)) AS model_accuracy, max(trained_at) AS updated_at
  FROM model_runs GROUP BY 1
)
SELECT coalesce(inc.date, s.date) AS date,
       CASE WHEN inc.date IS NOT NULL THEN inc.model_accuracy ELSE s.model_accuracy END AS model_accuracy,
       CASE WHEN inc.date IS NOT NULL THEN inc.updated_at ELSE s.updated_at END AS updated_at,
       coalesce(s.total_predictions, 0)::BIGINT AS total_predictions,
       coalesce(s.high_risk_count, 0)::BIGINT AS high_risk_count,
       coalesce(s.moderate_risk_count, 0)::BIGINT AS moderate_risk_count,
       coalesce(s.low_risk_count, 0)::BIGINT AS low_risk_count
FROM daily_summary s FULL OUTER JOIN inc ON s.date = inc.date
