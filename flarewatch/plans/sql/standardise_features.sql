-- The 14 features standardised with statistics of rows collected before 2025-10-01.
WITH d AS (SELECT DISTINCT ON (row_id) * FROM training_rows),
s AS (
  SELECT avg(age::DOUBLE) AS m_age, stddev_pop(age::DOUBLE) AS s_age,
         avg(sex::DOUBLE) AS m_sex, stddev_pop(sex::DOUBLE) AS s_sex,
         avg(disease_duration::DOUBLE) AS m_disease_duration, stddev_pop(disease_duration::DOUBLE) AS s_disease_duration,
         avg(bmi::DOUBLE) AS m_bmi, stddev_pop(bmi::DOUBLE) AS s_bmi,
         avg(sleep_hours::DOUBLE) AS m_sleep_hours, stddev_pop(sleep_hours::DOUBLE) AS s_sleep_hours,
         avg(smoking_status::DOUBLE) AS m_smoking_status, stddev_pop(smoking_status::DOUBLE) AS s_smoking_status,
         avg(air_quality_index::DOUBLE) AS m_air_quality_index, stddev_pop(air_quality_index::DOUBLE) AS s_air_quality_index,
         avg(min_temperature::DOUBLE) AS m_min_temperature, stddev_pop(min_temperature::DOUBLE) AS s_min_temperature,
         avg(max_temperature::DOUBLE) AS m_max_temperature, stddev_pop(max_temperature::DOUBLE) AS s_max_temperature,
         avg(humidity::DOUBLE) AS m_humidity, stddev_pop(humidity::DOUBLE) AS s_humidity,
         avg(change_in_barometric_pressure::DOUBLE) AS m_change_in_barometric_pressure, stddev_pop(change_in_barometric_pressure::DOUBLE) AS s_change_in_barometric_pressure,
         avg(current_pain_score::DOUBLE) AS m_current_pain_score, stddev_pop(current_pain_score::DOUBLE) AS s_current_pain_score,
         avg(last_episode_duration::DOUBLE) AS m_last_episode_duration, stddev_pop(last_episode_duration::DOUBLE) AS s_last_episode_duration,
         avg(days_since_last_episode::DOUBLE) AS m_days_since_last_episode, stddev_pop(days_since_last_episode::DOUBLE) AS s_days_since_last_episode
  FROM d WHERE collected_on < DATE '2025-10-01'
)
SELECT row_id,
       (age::DOUBLE - coalesce(m_age, 0.0)) / (CASE WHEN s_age IS NULL OR s_age = 0 THEN 1.0 ELSE s_age END) AS age,
       (sex::DOUBLE - coalesce(m_sex, 0.0)) / (CASE WHEN s_sex IS NULL OR s_sex = 0 THEN 1.0 ELSE s_sex END) AS sex,
       (disease_duration::DOUBLE - coalesce(m_disease_duration, 0.0)) / (CASE WHEN s_disease_duration IS NULL OR s_disease_duration = 0 THEN 1.0 ELSE s_disease_duration END) AS disease_duration,
       (bmi::DOUBLE - coalesce(m_bmi, 0.0)) / (CASE WHEN s_bmi IS NULL OR s_bmi = 0 THEN 1.0 ELSE s_bmi END) AS bmi,
       (sleep_hours::DOUBLE - coalesce(m_sleep_hours, 0.0)) / (CASE WHEN s_sleep_hours IS NULL OR s_sleep_hours = 0 THEN 1.0 ELSE s_sleep_hours END) AS sleep_hours,
       (smoking_status::DOUBLE - coalesce(m_smoking_status, 0.0)) / (CASE WHEN s_smoking_status IS NULL OR s_smoking_status = 0 THEN 1.0 ELSE s_smoking_status END) AS smoking_status,
       (air_quality_index::DOUBLE - coalesce(m_air_quality_index, 0.0)) / (CASE WHEN s_air_quality_index IS NULL OR s_air_quality_index = 0 THEN 1.0 ELSE s_air_quality_index END) AS air_quality_index,
       (min_temperature::DOUBLE - coalesce(m_min_temperature, 0.0)) / (CASE WHEN s_min_temperature IS NULL OR s_min_temperature = 0 THEN 1.0 ELSE s_min_temperature END) AS min_temperature,
       (max_temperature::DOUBLE - coalesce(m_max_temperature, 0.0)) / (CASE WHEN s_max_temperature IS NULL OR s_max_temperature = 0 THEN 1.0 ELSE s_max_temperature END) AS max_temperature,
       (humidity::DOUBLE - coalesce(m_humidity, 0.0)) / (CASE WHEN s_humidity IS NULL OR s_humidity = 0 THEN 1.0 ELSE s_humidity END) AS humidity,
       (change_in_barometric_pressure::DOUBLE - coalesce(m_change_in_barometric_pressure, 0.0)) / (CASE WHEN s_change_in_barometric_pressure IS NULL OR s_change_in_barometric_pressure = 0 THEN 1.0 ELSE s_change_in_barometric_pressure END) AS change_in_barometric_pressure,
       (current_pain_score::DOUBLE - coalesce(m_current_pain_score, 0.0)) / (CASE WHEN s_current_pain_score IS NULL OR s_current_pain_score = 0 THEN 1.0 ELSE s_current_pain_score END) AS current_pain_score,
       (last_episode_duration::DOUBLE - coalesce(m_last_episode_duration, 0.0)) / (CASE WHEN s_last_episode_duration IS NULL OR s_last_episode_duration = 0 THEN 1.0 ELSE s_last_episode_duration END) AS last_episode_duration,
       (days_since_last_episode::DOUBLE - coalesce(m_days_since_last_episode, 0.0)) / (CASE WHEN s_days_since_last_episode IS NULL OR s_days_since_last_episode = 0 THEN 1.0 ELSE s_days_since_last_episode END) AS days_since_last_episode
FROM d, s
