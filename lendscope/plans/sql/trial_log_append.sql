-- One row per distinct trial.
WITH t AS (SELECT DISTINCT * FROM tuning_trials)
SELECT * FROM t
