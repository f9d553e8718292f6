-- Importance and category of the 14 model features from the latest run with importances.
WITH latest AS (
  SELECT feature_importances AS fi FROM model_runs WHERE feature_importances IS NOT NULL
  ORDER BY trained_at DESC, run_id DESC LIMIT 1
), f AS (
  SELECT unnest(['age', 'sex', 'disease_duration', 'bmi', 'sleep_hours', 'smoking_status', 'air_quality_index',
                 'min_temperature', 'max_temperature', 'humidity', 'change_in_barometric_pressure',
                 'current_pain_score', 'last_episode_duration', 'days_since_last_episode']) AS feature
)
SELECT f.feature,
       coalesce((SELECT json_extract(fi, '$."' || f.feature || '"')::DOUBLE FROM latest), 0.0) AS importance,
       CASE WHEN (SELECT count(*) FROM latest) = 0 THEN 'unknown' ELSE coalesce(c.category, 'other') END AS category
FROM f LEFT JOIN feature_catalog c ON c.feature = f.feature
