-- Upserted summary with true daily counts from the prediction log.
WITH inc AS (
  SELECT CAST(timezone('UTC', trained_at) AS DATE) AS date,
         arg_max(accuracy, (trained_at, run_id)) AS model_accuracy, max(trained_at) AS updated_at
  FROM model_runs GROUP BY 1
), up AS (
  SELECT coalesce(inc.date, s.date) AS date,
         CASE WHEN inc.date IS NOT NULL THEN inc.model_accuracy ELSE s.model_accuracy END AS model_accuracy,
         CASE WHEN inc.date IS NOT NULL THEN inc.updated_at ELSE s.updated_at END AS updated_at,
         coalesce(s.total_predictions, 0) AS total_predictions, coalesce(s.high_risk_count, 0) AS high_risk_count,
         coalesce(s.moderate_risk_count, 0) AS moderate_risk_count, coalesce(s.low_risk_count, 0) AS low_risk_count
  FROM daily_summary s FULL OUTER JOIN inc ON s.date = inc.date
), c AS (
  SELECT CAST(timezone('UTC', ts) AS DATE) AS date, count(*) AS total_predictions,
         count_if(risk_level = 'high') AS high_risk_count, count_if(risk_level = 'moderate') AS moderate_risk_count,
         count_if(risk_level = 'low') AS low_risk_count
  FROM prediction_log GROUP BY 1
)
SELECT coalesce(c.date, up.date) AS date, up.model_accuracy, up.updated_at,
       (CASE WHEN c.date IS NOT NULL THEN c.total_predictions ELSE up.total_predictions END)::BIGINT AS total_predictions,
       (CASE WHEN c.date IS NOT NULL THEN c.high_risk_count ELSE up.high_risk_count END)::BIGINT AS high_risk_count,
       (CASE WHEN c.date IS NOT NULL THEN c.moderate_risk_count ELSE up.moderate_risk_count END)::BIGINT AS moderate_risk_count,
       (CASE WHEN c.date IS NOT NULL THEN c.low_risk_count ELSE up.low_risk_count END)::BIGINT AS low_risk_count
FROM up FULL OUTER JOIN c ON up.date = c.date
