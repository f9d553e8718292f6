-- Failing requests with every reason in feature order, one row per obs_id.
WITH r AS (
  SELECT DISTINCT ON (obs_id) obs_id, received_at, user_id,
  list_filter([
    CASE WHEN age IS NULL THEN 'age:missing' WHEN age < 18 OR age > 100 THEN 'age:out_of_range' WHEN age <> floor(age) THEN 'age:not_integer' END,
    CASE WHEN sex IS NULL THEN 'sex:missing' WHEN sex < 0 OR sex > 1 THEN 'sex:out_of_range' WHEN sex <> floor(sex) THEN 'sex:not_integer' END,
    CASE WHEN disease_duration IS NULL THEN 'disease_duration:missing' WHEN disease_duration < 0 OR disease_duration > 50 THEN 'disease_duration:out_of_range' END,
    CASE WHEN bmi IS NULL THEN 'bmi:missing' WHEN bmi < 10 OR bmi > 60 THEN 'bmi:out_of_range' END,
    CASE WHEN sleep_hours IS NULL THEN 'sleep_hours:missing' WHEN sleep_hours < 0 OR sleep_hours > 24 THEN 'sleep_hours:out_of_range' END,
    CASE WHEN smoking_status IS NULL THEN 'smoking_status:missing' WHEN smoking_status < 0 OR smoking_status > 2 THEN 'smoking_status:out_of_range' WHEN smoking_status <> floor(smoking_status) THEN 'smoking_status:not_integer' END,
    CASE WHEN air_quality_index IS NULL THEN 'air_quality_index:missing' WHEN air_quality_index < 0 OR air_quality_index > 500 THEN 'air_quality_index:out_of_range' END,
    CASE WHEN min_temperature IS NULL THEN 'min_temperature:missing' WHEN min_temperature < -30 OR min_temperature > 50 THEN 'min_temperature:out_of_range' END,
    CASE WHEN max_temperature IS NULL THEN 'max_temperature:missing' WHEN max_temperature < -20 OR max_temperature > 55 THEN 'max_temperature:out_of_range' END,
    CASE WHEN humidity IS NULL THEN 'humidity:missing' WHEN humidity < 0 OR humidity > 100 THEN 'humidity:out_of_range' END,
    CASE WHEN change_in_barometric_pressure IS NULL THEN 'change_in_barometric_pressure:missing' WHEN change_in_barometric_pressure < -30 OR change_in_barometric_pressure > 30 THEN 'change_in_barometric_pressure:out_of_range' END,
    CASE WHEN current_pain_score IS NULL THEN 'current_pain_score:missing' WHEN current_pain_score < 0 OR current_pain_score > 10 THEN 'current_pain_score:out_of_range' WHEN current_pain_score <> floor(current_pain_score) THEN 'current_pain_score:not_integer' END,
    CASE WHEN last_episode_duration IS NULL THEN 'last_episode_duration:missing' WHEN last_episode_duration < 0 OR last_episode_duration > 30 THEN 'last_episode_duration:out_of_range' WHEN last_episode_duration <> floor(last_episode_duration) THEN 'last_episode_duration:not_integer' END,
    CASE WHEN days_since_last_episode IS NULL THEN 'days_since_last_episode:missing' WHEN days_since_last_episode < 0 OR days_since_last_episode > 180 THEN 'days_since_last_episode:out_of_range' WHEN days_since_last_episode <> floor(days_since_last_episode) THEN 'days_since_last_episode:not_integer' END
  ], lambda x: x IS NOT NULL) AS reasons
  FROM observations
)
SELECT obs_id, received_at, user_id, reasons, len(reasons)::INTEGER AS n_reasons FROM r WHERE len(reasons) > 0
