-- Additive rule score in exact decimals, rule label and label text.
WITH s AS (
  SELECT row_id, (
      CASE WHEN sleep_hours < 6 THEN 0.22 ELSE 0 END
    + CASE WHEN sleep_hours > 9 THEN 0.08 ELSE 0 END
    + CASE WHEN smoking_status = 1 THEN 0.18 ELSE 0 END
    + CASE WHEN age > 60 THEN 0.08 ELSE 0 END
    + CASE WHEN disease_duration > 15 THEN 0.12 ELSE 0 END
    + CASE WHEN bmi > 30 THEN 0.13 WHEN bmi < 20 THEN 0.08 ELSE 0 END
    + CASE WHEN humidity > 75 THEN 0.12 ELSE 0 END
    + CASE WHEN air_quality_index > 100 THEN 0.13 ELSE 0 END
    + CASE WHEN min_temperature < 10 THEN 0.10 ELSE 0 END
    + CASE WHEN change_in_barometric_pressure < -10 THEN 0.18 WHEN change_in_barometric_pressure < -5 THEN 0.10 ELSE 0 END
    + CASE WHEN current_pain_score > 6 THEN 0.18 ELSE 0 END
    + CASE WHEN days_since_last_episode < 14 THEN 0.25 WHEN days_since_last_episode < 30 THEN 0.15
           WHEN days_since_last_episode < 60 THEN 0.08 ELSE 0 END
    + CASE WHEN last_episode_duration > 14 THEN 0.15 WHEN last_episode_duration > 7 THEN 0.10
           WHEN last_episode_duration > 0 THEN 0.05 ELSE 0 END
    + CASE WHEN bmi > 30 AND sleep_hours < 6 THEN 0.08 ELSE 0 END
    + CASE WHEN smoking_status = 1 AND air_quality_index > 100 THEN 0.08 ELSE 0 END
    + CASE WHEN days_since_last_episode < 30 AND current_pain_score > 6 THEN 0.10 ELSE 0 END
  )::DECIMAL(4,2) AS score
  FROM training_rows
)
SELECT row_id, score, (score > 0.55)::INTEGER AS rule_label,
       CASE WHEN score > 0.55 THEN 'Inflammation' ELSE 'Remission' END AS label_text
FROM s
