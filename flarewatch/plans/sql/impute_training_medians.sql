-- The 14 features with nulls replaced by exact column medians.
WITH m AS (
  SELECT median(age::DOUBLE) AS m_age,
       median(sex::DOUBLE) AS m_sex,
       median(disease_duration::DOUBLE) AS m_disease_duration,
       median(bmi::DOUBLE) AS m_bmi,
       median(sleep_hours::DOUBLE) AS m_sleep_hours,
       median(smoking_status::DOUBLE) AS m_smoking_status,
       median(air_quality_index::DOUBLE) AS m_air_quality_index,
       median(min_temperature::DOUBLE) AS m_min_temperature,
       median(max_temperature::DOUBLE) AS m_max_temperature,
       median(humidity::DOUBLE) AS m_humidity,
       median(change_in_barometric_pressure::DOUBLE) AS m_change_in_barometric_pressure,
       median(current_pain_score::DOUBLE) AS m_current_pain_score,
       median(last_episode_duration::DOUBLE) AS m_last_episode_duration,
       median(days_since_last_episode::DOUBLE) AS m_days_since_last_episode
  FROM training_rows
)
SELECT t.row_id,
       coalesce(t.age::DOUBLE, m.m_age) AS age,
       coalesce(t.sex::DOUBLE, m.m_sex) AS sex,
       coalesce(t.disease_duration::DOUBLE, m.m_disease_duration) AS disease_duration,
       coalesce(t.bmi::DOUBLE, m.m_bmi) AS bmi,
       coalesce(t.sleep_hours::DOUBLE, m.m_sleep_hours) AS sleep_hours,
       coalesce(t.smoking_status::DOUBLE, m.m_smoking_status) AS smoking_status,
       coalesce(t.air_quality_index::DOUBLE, m.m_air_quality_index) AS air_quality_index,
       coalesce(t.min_temperature::DOUBLE, m.m_min_temperature) AS min_temperature,
       coalesce(t.max_temperature::DOUBLE, m.m_max_temperature) AS max_temperature,
       coalesce(t.humidity::DOUBLE, m.m_humidity) AS humidity,
       coalesce(t.change_in_barometric_pressure::DOUBLE, m.m_change_in_barometric_pressure) AS change_in_barometric_pressure,
       coalesce(t.current_pain_score::DOUBLE, m.m_current_pain_score) AS current_pain_score,
       coalesce(t.last_episode_duration::DOUBLE, m.m_last_episode_duration) AS last_episode_duration,
       coalesce(t.days_since_last_episode::DOUBLE, m.m_days_since_last_episode) AS days_since_last_episode,
       t.inflammation
FROM training_rows t, m
