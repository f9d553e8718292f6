-- Expected BMI by sex and inclusive age band (smallest band id), 27.0 when no band matches.
WITH t AS (SELECT row_id, age, sex, row_number() OVER () AS rid FROM training_rows),
m AS (
  SELECT t.row_id, t.age, t.sex, t.rid, min(b.band_id) AS band_id
  FROM t LEFT JOIN bmi_bands b ON b.sex = t.sex AND t.age BETWEEN b.age_min AND b.age_max
  GROUP BY t.row_id, t.age, t.sex, t.rid
)
SELECT m.row_id, m.age, m.sex, m.band_id, coalesce(b.bmi_mean, 27.0)::DOUBLE AS expected_bmi, b.bmi_sd AS expected_bmi_sd
FROM m LEFT JOIN bmi_bands b ON b.band_id = m.band_id
