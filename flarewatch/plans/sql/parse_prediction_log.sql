-- Typed prediction log: parsed triggers, object check and the 14 features by exact key.
WITH d AS (
  SELECT *, CASE WHEN json_type(CASE WHEN json_valid(features) THEN features END) = 'OBJECT' THEN features END AS f
  FROM prediction_log
)
SELECT id, ts, user_id, prediction, probability, confidence, risk_level,
       CASE WHEN json_type(CASE WHEN json_valid(triggers) THEN triggers END) = 'ARRAY'
            THEN from_json(triggers, '[{"trigger":"VARCHAR","severity":"VARCHAR","impact_score":"DOUBLE"}]') END AS triggers,
       f IS NOT NULL AS features_ok,
       CASE WHEN json_type(f, '$."age"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."age"')::DOUBLE END AS age,
       CASE WHEN json_type(f, '$."sex"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."sex"')::DOUBLE END AS sex,
       CASE WHEN json_type(f, '$."disease_duration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."disease_duration"')::DOUBLE END AS disease_duration,
       CASE WHEN json_type(f, '$."bmi"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."bmi"')::DOUBLE END AS bmi,
       CASE WHEN json_type(f, '$."sleep_hours"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."sleep_hours"')::DOUBLE END AS sleep_hours,
       CASE WHEN json_type(f, '$."smoking_status"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."smoking_status"')::DOUBLE END AS smoking_status,
       CASE WHEN json_type(f, '$."air_quality_index"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."air_quality_index"')::DOUBLE END AS air_quality_index,
       CASE WHEN json_type(f, '$."min_temperature"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."min_temperature"')::DOUBLE END AS min_temperature,
       CASE WHEN json_type(f, '$."max_temperature"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."max_temperature"')::DOUBLE END AS max_temperature,
       CASE WHEN json_type(f, '$."humidity"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."humidity"')::DOUBLE END AS humidity,
       CASE WHEN json_type(f, '$."change_in_barometric_pressure"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."change_in_barometric_pressure"')::DOUBLE END AS change_in_barometric_pressure,
       CASE WHEN json_type(f, '$."current_pain_score"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."current_pain_score"')::DOUBLE END AS current_pain_score,
       CASE WHEN json_type(f, '$."last_episode_duration"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."last_episode_duration"')::DOUBLE END AS last_episode_duration,
       CASE WHEN json_type(f, '$."days_since_last_episode"') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN json_extract(f, '$."days_since_last_episode"')::DOUBLE END AS days_since_last_episode
FROM d
