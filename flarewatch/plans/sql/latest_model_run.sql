-- Latest run of each model type and its number of runs.
SELECT model_type, arg_max(run_id, (trained_at, run_id)) AS run_id, max(trained_at) AS trained_at,
       arg_max(accuracy, (trained_at, run_id)) AS accuracy, arg_max(auc, (trained_at, run_id)) AS auc,
       arg_max(total_samples, (trained_at, run_id)) AS total_samples, count(*)::BIGINT AS runs
FROM model_runs GROUP BY model_type
