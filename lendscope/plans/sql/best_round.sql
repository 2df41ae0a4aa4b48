-- First round with the highest mean test AUC.
WITH r AS (SELECT DISTINCT * FROM tuning_rounds)
SELECT trial_id, iter AS best_iter, test_auc_mean AS best_test_auc FROM (
  SELECT *, row_number() OVER (PARTITION BY trial_id ORDER BY test_auc_mean DESC, iter) AS rn FROM r WHERE test_auc_mean IS NOT NULL) WHERE rn = 1
