-- Per-trial AUC summary over rounds with two gaps.
WITH r AS (SELECT DISTINCT * FROM tuning_rounds),
s AS (SELECT trial_id, count(*)::BIGINT AS rounds, avg(train_auc_mean) AS train_mean, avg(test_auc_mean) AS test_mean,
  min(test_auc_mean) AS test_min, max(test_auc_mean) AS test_max FROM r GROUP BY trial_id)
SELECT *, train_mean - test_mean AS gap_mean, train_mean - test_min AS gap_min FROM s
