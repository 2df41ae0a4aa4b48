-- Evaluation log in long form.
WITH r AS (SELECT DISTINCT * FROM tuning_rounds)
SELECT trial_id, iter, 'train' AS split, 'mean' AS stat, train_auc_mean AS value FROM r
UNION ALL SELECT trial_id, iter, 'train', 'std', train_auc_std FROM r
UNION ALL SELECT trial_id, iter, 'test', 'mean', test_auc_mean FROM r
UNION ALL SELECT trial_id, iter, 'test', 'std', test_auc_std FROM r
