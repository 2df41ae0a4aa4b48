-- Top five trials by AUC, accuracy and smallest overfit gap.
WITH t AS (SELECT DISTINCT * FROM tuning_trials), r AS (SELECT DISTINCT * FROM tuning_rounds),
s AS (SELECT trial_id, count(*)::BIGINT AS rounds, avg(train_auc_mean) AS train_mean, avg(test_auc_mean) AS test_mean,
  min(test_auc_mean) AS test_min, max(test_auc_mean) AS test_max FROM r GROUP BY trial_id),
ok AS (SELECT * FROM t WHERE holdout_auc IS NOT NULL),
b AS (SELECT 'holdout_auc' AS metric, trial_id, holdout_auc AS value, row_number() OVER (ORDER BY holdout_auc DESC, trial_id) AS rk FROM ok
  UNION ALL SELECT 'accuracy', trial_id, v, row_number() OVER (ORDER BY v DESC, trial_id) FROM (SELECT trial_id, (CASE WHEN (tp + tn + fp + fn) <> 0 THEN (tp + tn)::DOUBLE / (tp + tn + fp + fn) END) AS v FROM ok) WHERE v IS NOT NULL
  UNION ALL SELECT 'overfit_gap', ok.trial_id, s.train_mean - s.test_mean, row_number() OVER (ORDER BY s.train_mean - s.test_mean, ok.trial_id) FROM ok JOIN s USING (trial_id))
SELECT metric, CAST(rk AS INTEGER) AS rank, trial_id, value FROM b WHERE rk <= 5
