-- Primary-rule triggers of each valid request with severity, impact and position.
WITH v AS (
  SELECT DISTINCT ON (obs_id) * FROM observations WHERE age IS NOT NULL AND age BETWEEN 18 AND 100 AND age = floor(age)
  AND sex IS NOT NULL AND sex BETWEEN 0 AND 1 AND sex = floor(sex)
  AND disease_duration IS NOT NULL AND disease_duration BETWEEN 0 AND 50
  AND bmi IS NOT NULL AND bmi BETWEEN 10 AND 60
  AND sleep_hours IS NOT NULL AND sleep_hours BETWEEN 0 AND 24
  AND smoking_status IS NOT NULL AND smoking_status BETWEEN 0 AND 2 AND smoking_status = floor(smoking_status)
  AND air_quality_index IS NOT NULL AND air_quality_index BETWEEN 0 AND 500
  AND min_temperature IS NOT NULL AND min_temperature BETWEEN -30 AND 50
  AND max_temperature IS NOT NULL AND max_temperature BETWEEN -20 AND 55
  AND humidity IS NOT NULL AND humidity BETWEEN 0 AND 100
  AND change_in_barometric_pressure IS NOT NULL AND change_in_barometric_pressure BETWEEN -30 AND 30
  AND current_pain_score IS NOT NULL AND current_pain_score BETWEEN 0 AND 10 AND current_pain_score = floor(current_pain_score)
  AND last_episode_duration IS NOT NULL AND last_episode_duration BETWEEN 0 AND 30 AND last_episode_duration = floor(last_episode_duration)
  AND days_since_last_episode IS NOT NULL AND days_since_last_episode BETWEEN 0 AND 180 AND days_since_last_episode = floor(days_since_last_episode)
), imp AS (
  SELECT feature_importances AS fi FROM model_runs WHERE feature_importances IS NOT NULL
  ORDER BY trained_at DESC, run_id DESC LIMIT 1
), r AS (SELECT * FROM trigger_rules WHERE rule_set = 'primary'),
long AS (
  SELECT v.obs_id, r.rule_no, r.trigger, r.op, r.value, r.moderate, r.high, r.feature,
         CASE r.feature
           WHEN 'age' THEN age WHEN 'sex' THEN sex WHEN 'disease_duration' THEN disease_duration WHEN 'bmi' THEN bmi
           WHEN 'sleep_hours' THEN sleep_hours WHEN 'smoking_status' THEN smoking_status
           WHEN 'air_quality_index' THEN air_quality_index WHEN 'min_temperature' THEN min_temperature
           WHEN 'max_temperature' THEN max_temperature WHEN 'humidity' THEN humidity
           WHEN 'change_in_barometric_pressure' THEN change_in_barometric_pressure
           WHEN 'current_pain_score' THEN current_pain_score WHEN 'last_episode_duration' THEN last_episode_duration
           WHEN 'days_since_last_episode' THEN days_since_last_episode END AS x
  FROM v, r
), sev AS (
  SELECT *, CASE
    WHEN op = 'eq' THEN CASE WHEN x = value THEN 'high' END
    WHEN (op = 'lt' AND x < high) OR (op = 'gt' AND x > high) OR (op = 'gte' AND x >= high) OR (op = 'lte' AND x <= high) THEN 'high'
    WHEN (op = 'lt' AND x < moderate) OR (op = 'gt' AND x > moderate) OR (op = 'gte' AND x >= moderate) OR (op = 'lte' AND x <= moderate) THEN 'moderate'
    WHEN (op = 'lt' AND x < value) OR (op = 'gt' AND x > value) OR (op = 'gte' AND x >= value) OR (op = 'lte' AND x <= value) THEN 'low'
  END AS severity
  FROM long
), fired AS (
  SELECT sev.obs_id, sev.rule_no, sev.trigger, sev.severity,
         coalesce((SELECT json_extract(fi, '$."' || sev.feature || '"')::DOUBLE FROM imp), 0.0) AS impact_score
  FROM sev WHERE severity IS NOT NULL
)
SELECT obs_id, trigger, severity, impact_score,
       row_number() OVER (PARTITION BY obs_id ORDER BY impact_score DESC, rule_no ASC)::INTEGER AS position
FROM fired
