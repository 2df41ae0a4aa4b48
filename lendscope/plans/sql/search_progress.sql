-- Best holdout AUC so far per search run.
WITH t AS (SELECT DISTINCT * FROM tuning_trials)
SELECT trial_id, run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY started_at, trial_id) AS INTEGER) AS seq, holdout_auc,
  max(holdout_auc) OVER (PARTITION BY run_id ORDER BY started_at, trial_id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far FROM t
