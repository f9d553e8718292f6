-- Exact description of the 19 features and the label over all stored rows.
  SELECT 'age' AS column, count(age)::BIGINT AS count, avg(age::DOUBLE) AS mean, stddev_samp(age::DOUBLE) AS stddev,
         min(age::DOUBLE) AS min, quantile_cont(age::DOUBLE, 0.25) AS q25, quantile_cont(age::DOUBLE, 0.5) AS q50,
         quantile_cont(age::DOUBLE, 0.75) AS q75, max(age::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'sex' AS column, count(sex)::BIGINT AS count, avg(sex::DOUBLE) AS mean, stddev_samp(sex::DOUBLE) AS stddev,
         min(sex::DOUBLE) AS min, quantile_cont(sex::DOUBLE, 0.25) AS q25, quantile_cont(sex::DOUBLE, 0.5) AS q50,
         quantile_cont(sex::DOUBLE, 0.75) AS q75, max(sex::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'disease_duration' AS column, count(disease_duration)::BIGINT AS count, avg(disease_duration::DOUBLE) AS mean, stddev_samp(disease_duration::DOUBLE) AS stddev,
         min(disease_duration::DOUBLE) AS min, quantile_cont(disease_duration::DOUBLE, 0.25) AS q25, quantile_cont(disease_duration::DOUBLE, 0.5) AS q50,
         quantile_cont(disease_duration::DOUBLE, 0.75) AS q75, max(disease_duration::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'bmi' AS column, count(bmi)::BIGINT AS count, avg(bmi::DOUBLE) AS mean, stddev_samp(bmi::DOUBLE) AS stddev,
         min(bmi::DOUBLE) AS min, quantile_cont(bmi::DOUBLE, 0.25) AS q25, quantile_cont(bmi::DOUBLE, 0.5) AS q50,
         quantile_cont(bmi::DOUBLE, 0.75) AS q75, max(bmi::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'sleep_hours' AS column, count(sleep_hours)::BIGINT AS count, avg(sleep_hours::DOUBLE) AS mean, stddev_samp(sleep_hours::DOUBLE) AS stddev,
         min(sleep_hours::DOUBLE) AS min, quantile_cont(sleep_hours::DOUBLE, 0.25) AS q25, quantile_cont(sleep_hours::DOUBLE, 0.5) AS q50,
         quantile_cont(sleep_hours::DOUBLE, 0.75) AS q75, max(sleep_hours::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'smoking_status' AS column, count(smoking_status)::BIGINT AS count, avg(smoking_status::DOUBLE) AS mean, stddev_samp(smoking_status::DOUBLE) AS stddev,
         min(smoking_status::DOUBLE) AS min, quantile_cont(smoking_status::DOUBLE, 0.25) AS q25, quantile_cont(smoking_status::DOUBLE, 0.5) AS q50,
         quantile_cont(smoking_status::DOUBLE, 0.75) AS q75, max(smoking_status::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'air_quality_index' AS column, count(air_quality_index)::BIGINT AS count, avg(air_quality_index::DOUBLE) AS mean, stddev_samp(air_quality_index::DOUBLE) AS stddev,
         min(air_quality_index::DOUBLE) AS min, quantile_cont(air_quality_index::DOUBLE, 0.25) AS q25, quantile_cont(air_quality_index::DOUBLE, 0.5) AS q50,
         quantile_cont(air_quality_index::DOUBLE, 0.75) AS q75, max(air_quality_index::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'min_temperature' AS column, count(min_temperature)::BIGINT AS count, avg(min_temperature::DOUBLE) AS mean, stddev_samp(min_temperature::DOUBLE) AS stddev,
         min(min_temperature::DOUBLE) AS min, quantile_cont(min_temperature::DOUBLE, 0.25) AS q25, quantile_cont(min_temperature::DOUBLE, 0.5) AS q50,
         quantile_cont(min_temperature::DOUBLE, 0.75) AS q75, max(min_temperature::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'max_temperature' AS column, count(max_temperature)::BIGINT AS count, avg(max_temperature::DOUBLE) AS mean, stddev_samp(max_temperature::DOUBLE) AS stddev,
         min(max_temperature::DOUBLE) AS min, quantile_cont(max_temperature::DOUBLE, 0.25) AS q25, quantile_cont(max_temperature::DOUBLE, 0.5) AS q50,
         quantile_cont(max_temperature::DOUBLE, 0.75) AS q75, max(max_temperature::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'humidity' AS column, count(humidity)::BIGINT AS count, avg(humidity::DOUBLE) AS mean, stddev_samp(humidity::DOUBLE) AS stddev,
         min(humidity::DOUBLE) AS min, quantile_cont(humidity::DOUBLE, 0.25) AS q25, quantile_cont(humidity::DOUBLE, 0.5) AS q50,
         quantile_cont(humidity::DOUBLE, 0.75) AS q75, max(humidity::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'change_in_barometric_pressure' AS column, count(change_in_barometric_pressure)::BIGINT AS count, avg(change_in_barometric_pressure::DOUBLE) AS mean, stddev_samp(change_in_barometric_pressure::DOUBLE) AS stddev,
         min(change_in_barometric_pressure::DOUBLE) AS min, quantile_cont(change_in_barometric_pressure::DOUBLE, 0.25) AS q25, quantile_cont(change_in_barometric_pressure::DOUBLE, 0.5) AS q50,
         quantile_cont(change_in_barometric_pressure::DOUBLE, 0.75) AS q75, max(change_in_barometric_pressure::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'current_pain_score' AS column, count(current_pain_score)::BIGINT AS count, avg(current_pain_score::DOUBLE) AS mean, stddev_samp(current_pain_score::DOUBLE) AS stddev,
         min(current_pain_score::DOUBLE) AS min, quantile_cont(current_pain_score::DOUBLE, 0.25) AS q25, quantile_cont(current_pain_score::DOUBLE, 0.5) AS q50,
         quantile_cont(current_pain_score::DOUBLE, 0.75) AS q75, max(current_pain_score::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'last_episode_duration' AS column, count(last_episode_duration)::BIGINT AS count, avg(last_episode_duration::DOUBLE) AS mean, stddev_samp(last_episode_duration::DOUBLE) AS stddev,
         min(last_episode_duration::DOUBLE) AS min, quantile_cont(last_episode_duration::DOUBLE, 0.25) AS q25, quantile_cont(last_episode_duration::DOUBLE, 0.5) AS q50,
         quantile_cont(last_episode_duration::DOUBLE, 0.75) AS q75, max(last_episode_duration::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'days_since_last_episode' AS column, count(days_since_last_episode)::BIGINT AS count, avg(days_since_last_episode::DOUBLE) AS mean, stddev_samp(days_since_last_episode::DOUBLE) AS stddev,
         min(days_since_last_episode::DOUBLE) AS min, quantile_cont(days_since_last_episode::DOUBLE, 0.25) AS q25, quantile_cont(days_since_last_episode::DOUBLE, 0.5) AS q50,
         quantile_cont(days_since_last_episode::DOUBLE, 0.75) AS q75, max(days_since_last_episode::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'barometric_pressure' AS column, count(barometric_pressure)::BIGINT AS count, avg(barometric_pressure::DOUBLE) AS mean, stddev_samp(barometric_pressure::DOUBLE) AS stddev,
         min(barometric_pressure::DOUBLE) AS min, quantile_cont(barometric_pressure::DOUBLE, 0.25) AS q25, quantile_cont(barometric_pressure::DOUBLE, 0.5) AS q50,
         quantile_cont(barometric_pressure::DOUBLE, 0.75) AS q75, max(barometric_pressure::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'precipitation' AS column, count(precipitation)::BIGINT AS count, avg(precipitation::DOUBLE) AS mean, stddev_samp(precipitation::DOUBLE) AS stddev,
         min(precipitation::DOUBLE) AS min, quantile_cont(precipitation::DOUBLE, 0.25) AS q25, quantile_cont(precipitation::DOUBLE, 0.5) AS q50,
         quantile_cont(precipitation::DOUBLE, 0.75) AS q75, max(precipitation::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'wind_speed' AS column, count(wind_speed)::BIGINT AS count, avg(wind_speed::DOUBLE) AS mean, stddev_samp(wind_speed::DOUBLE) AS stddev,
         min(wind_speed::DOUBLE) AS min, quantile_cont(wind_speed::DOUBLE, 0.25) AS q25, quantile_cont(wind_speed::DOUBLE, 0.5) AS q50,
         quantile_cont(wind_speed::DOUBLE, 0.75) AS q75, max(wind_speed::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'tender_joint_count' AS column, count(tender_joint_count)::BIGINT AS count, avg(tender_joint_count::DOUBLE) AS mean, stddev_samp(tender_joint_count::DOUBLE) AS stddev,
         min(tender_joint_count::DOUBLE) AS min, quantile_cont(tender_joint_count::DOUBLE, 0.25) AS q25, quantile_cont(tender_joint_count::DOUBLE, 0.5) AS q50,
         quantile_cont(tender_joint_count::DOUBLE, 0.75) AS q75, max(tender_joint_count::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'swollen_joint_count' AS column, count(swollen_joint_count)::BIGINT AS count, avg(swollen_joint_count::DOUBLE) AS mean, stddev_samp(swollen_joint_count::DOUBLE) AS stddev,
         min(swollen_joint_count::DOUBLE) AS min, quantile_cont(swollen_joint_count::DOUBLE, 0.25) AS q25, quantile_cont(swollen_joint_count::DOUBLE, 0.5) AS q50,
         quantile_cont(swollen_joint_count::DOUBLE, 0.75) AS q75, max(swollen_joint_count::DOUBLE) AS max FROM training_rows
UNION ALL
  SELECT 'inflammation' AS column, count(inflammation)::BIGINT AS count, avg(inflammation::DOUBLE) AS mean, stddev_samp(inflammation::DOUBLE) AS stddev,
         min(inflammation::DOUBLE) AS min, quantile_cont(inflammation::DOUBLE, 0.25) AS q25, quantile_cont(inflammation::DOUBLE, 0.5) AS q50,
         quantile_cont(inflammation::DOUBLE, 0.75) AS q75, max(inflammation::DOUBLE) AS max FROM training_rows
