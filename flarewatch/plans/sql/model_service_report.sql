-- Service periods of the gradient-boosted runs, found one run after the other, and the predictions made in each.
WITH RECURSIVE good AS (
  SELECT run_id, trained_at, accuracy, row_number() OVER (ORDER BY trained_at, run_id) AS n
  FROM model_runs WHERE model_type = 'gradient_boosting' AND accuracy >= 0.70 AND auc >= 0.75
), walk AS (
  SELECT n, run_id, trained_at, accuracy, accuracy AS serving, true AS taken FROM good WHERE n = 1
  UNION ALL
  SELECT g.n, g.run_id, g.trained_at, g.accuracy, CASE WHEN g.accuracy >= w.serving THEN g.accuracy ELSE w.serving END,
         g.accuracy >= w.serving
  FROM walk w JOIN good g ON g.n = w.n + 1
), served AS (
  SELECT run_id, trained_at, accuracy, n, lead(trained_at) OVER (ORDER BY n) AS until FROM walk WHERE taken
), placed AS (
  SELECT p.*, (SELECT arg_max(s.run_id, s.n) FROM served s WHERE s.trained_at <= p.ts) AS run_id FROM prediction_log p
), sums AS (
  SELECT run_id, count(*) AS predictions, avg((prediction = 1)::INT) AS flare_rate, avg(probability) AS mean_probability,
         avg((risk_level = 'high')::INT) AS high_risk_share
  FROM placed GROUP BY run_id
)
SELECT s.run_id, s.trained_at AS served_from, s.until AS served_until, s.accuracy, coalesce(predictions, 0) AS predictions,
       flare_rate, mean_probability, high_risk_share
FROM served s LEFT JOIN sums USING (run_id)
UNION ALL
SELECT NULL, NULL, (SELECT min(trained_at) FROM served), NULL, predictions, flare_rate, mean_probability, high_risk_share
FROM sums WHERE run_id IS NULL
