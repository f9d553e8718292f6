-- One row per request id.
SELECT DISTINCT ON (obs_id) * FROM observations
