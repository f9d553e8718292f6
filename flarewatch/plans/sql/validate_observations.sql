-- Valid requests, one row per obs_id.
SELECT DISTINCT ON (obs_id) obs_id, received_at, observed_at, user_id, age, sex, disease_duration, bmi, sleep_hours,
       smoking_status, air_quality_index, min_temperature, max_temperature, humidity, change_in_barometric_pressure,
       current_pain_score, last_episode_duration, days_since_last_episode
FROM observations
WHERE age IS NOT NULL AND age BETWEEN 18 AND 100 AND age = floor(age)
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
