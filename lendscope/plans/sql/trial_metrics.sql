-- Confusion metrics recomputed from each trial's counts.
WITH t AS (SELECT DISTINCT * FROM tuning_trials)
SELECT trial_id, (CASE WHEN ((tp + fp + tn + fn)) <> 0 THEN (tp + tn)::DOUBLE / ((tp + fp + tn + fn)) END) AS accuracy, (CASE WHEN (1.0 - (CASE WHEN ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)) <> 0 THEN ((tp + fp)::DOUBLE * (tp + fn) + (fn + tn)::DOUBLE * (fp + tn))::DOUBLE / ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)) END)) <> 0 THEN ((CASE WHEN ((tp + fp + tn + fn)) <> 0 THEN (tp + tn)::DOUBLE / ((tp + fp + tn + fn)) END) - (CASE WHEN ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)) <> 0 THEN ((tp + fp)::DOUBLE * (tp + fn) + (fn + tn)::DOUBLE * (fp + tn))::DOUBLE / ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)) END))::DOUBLE / (1.0 - (CASE WHEN ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)) <> 0 THEN ((tp + fp)::DOUBLE * (tp + fn) + (fn + tn)::DOUBLE * (fp + tn))::DOUBLE / ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)) END)) END) AS kappa, (CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END) AS sensitivity, (CASE WHEN (tn + fp) <> 0 THEN (tn)::DOUBLE / (tn + fp) END) AS specificity,
  (CASE WHEN (tp + fp) <> 0 THEN (tp)::DOUBLE / (tp + fp) END) AS precision, (CASE WHEN ((CASE WHEN (tp + fp) <> 0 THEN (tp)::DOUBLE / (tp + fp) END) + (CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END)) <> 0 THEN (2.0 * (CASE WHEN (tp + fp) <> 0 THEN (tp)::DOUBLE / (tp + fp) END) * (CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END))::DOUBLE / ((CASE WHEN (tp + fp) <> 0 THEN (tp)::DOUBLE / (tp + fp) END) + (CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END)) END) AS f1, ((CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END) + (CASE WHEN (tn + fp) <> 0 THEN (tn)::DOUBLE / (tn + fp) END)) / 2.0 AS balanced_accuracy
FROM t WHERE tp IS NOT NULL AND fp IS NOT NULL AND tn IS NOT NULL AND fn IS NOT NULL
