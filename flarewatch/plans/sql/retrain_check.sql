-- Retrain decision as of 2026-01-01 00:00 UTC for gradient_boosting, not forced.
WITH cur AS (SELECT count(*) AS current_samples FROM training_rows),
prev AS (
  SELECT * FROM model_runs WHERE model_type = 'gradient_boosting' ORDER BY trained_at DESC, run_id DESC LIMIT 1
), j AS (
  SELECT cur.current_samples, prev.run_id, prev.accuracy,
         cur.current_samples - prev.total_samples AS new_samples,
         floor((epoch_us(TIMESTAMPTZ '2026-01-01 00:00:00+00') - epoch_us(prev.trained_at)) / 86400000000)::BIGINT AS days_since
  FROM cur LEFT JOIN prev ON true
), r AS (
  SELECT *, list_filter([
      CASE WHEN run_id IS NULL THEN 'initial' END,
      CASE WHEN run_id IS NOT NULL AND new_samples >= 50 THEN 'new_data' END,
      CASE WHEN run_id IS NOT NULL AND days_since >= 7 THEN 'time_based' END,
      CASE WHEN run_id IS NOT NULL AND accuracy < 0.70 THEN 'performance' END], lambda x: x IS NOT NULL) AS reasons
  FROM j
)
SELECT len(reasons) > 0 AS should_retrain, reasons, current_samples::BIGINT AS current_samples,
       new_samples::BIGINT AS new_samples, days_since, accuracy AS prev_accuracy
FROM r
