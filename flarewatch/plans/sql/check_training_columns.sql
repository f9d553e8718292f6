-- Presence and null counts of the 14 features and the label.
  SELECT 'age' AS column, true AS present, count_if(age IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'sex' AS column, true AS present, count_if(sex IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'disease_duration' AS column, true AS present, count_if(disease_duration IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'bmi' AS column, true AS present, count_if(bmi IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'sleep_hours' AS column, true AS present, count_if(sleep_hours IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'smoking_status' AS column, true AS present, count_if(smoking_status IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'air_quality_index' AS column, true AS present, count_if(air_quality_index IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'min_temperature' AS column, true AS present, count_if(min_temperature IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'max_temperature' AS column, true AS present, count_if(max_temperature IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'humidity' AS column, true AS present, count_if(humidity IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'change_in_barometric_pressure' AS column, true AS present, count_if(change_in_barometric_pressure IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'current_pain_score' AS column, true AS present, count_if(current_pain_score IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'last_episode_duration' AS column, true AS present, count_if(last_episode_duration IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'days_since_last_episode' AS column, true AS present, count_if(days_since_last_episode IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
UNION ALL
  SELECT 'inflammation' AS column, true AS present, count_if(inflammation IS NULL)::BIGINT AS null_rows, count(*)::BIGINT AS rows FROM training_rows
