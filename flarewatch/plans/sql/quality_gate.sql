-- Each run against minimum accuracy 0.70, minimum AUC 0.75 and improvement >= 0.00 over its previous run.
WITH p AS (
  SELECT run_id, model_type, accuracy, auc,
         lag(accuracy) OVER (PARTITION BY model_type ORDER BY trained_at, run_id) AS prev_accuracy
  FROM model_runs
), r AS (
  SELECT run_id, model_type, prev_accuracy, accuracy - prev_accuracy AS improvement,
         list_filter([CASE WHEN accuracy < 0.70 THEN 'accuracy' END, CASE WHEN auc < 0.75 THEN 'auc' END,
                      CASE WHEN accuracy - prev_accuracy < 0.00 THEN 'improvement' END], lambda x: x IS NOT NULL) AS reasons
  FROM p
)
SELECT run_id, model_type, prev_accuracy, improvement, reasons, len(reasons) = 0 AS valid FROM r
