-- Per trigger name ('' when absent) over the 30-day window, with element defaults.
WITH w AS (
  SELECT prediction, triggers FROM prediction_log WHERE ts >= TIMESTAMPTZ '2025-12-02 00:00:00+00'
), parsed AS (
  SELECT CASE WHEN json_type(CASE WHEN json_valid(triggers) THEN triggers END) = 'ARRAY'
              THEN from_json(triggers, '[{"trigger":"VARCHAR","severity":"VARCHAR","impact_score":"DOUBLE"}]') END AS t
  FROM w
), el AS (
  SELECT coalesce(e.trigger, '') AS trigger, coalesce(e.severity, 'low') AS severity,
         coalesce(e.impact_score, 0.0) AS impact
  FROM (SELECT unnest(t) AS e FROM parsed)
), g AS (
  SELECT trigger, count(*) AS count,
         count_if(severity = 'high') AS high_count,
         count_if(severity = 'moderate') AS moderate_count,
         count_if(severity = 'low') AS low_count,
         avg(impact) AS average_impact_score
  FROM el GROUP BY trigger
)
SELECT trigger, count::BIGINT AS count,
       (100.0 * count / (SELECT count(*) FROM w))::DOUBLE AS percentage,
       high_count::BIGINT AS high_count, moderate_count::BIGINT AS moderate_count, low_count::BIGINT AS low_count,
       average_impact_score::DOUBLE AS average_impact_score,
       (SELECT count(*) FROM g)::BIGINT AS unique_triggers
FROM g
