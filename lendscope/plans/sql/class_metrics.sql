-- Eleven per-class rates per run.
WITH r AS (SELECT DISTINCT * FROM score_runs),
s AS (SELECT run_id, loan_id, model, score, scored_at FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, loan_id ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn FROM r)
      WHERE rn = 1),
la AS (SELECT DISTINCT loan_id, label FROM loan_applications WHERE label IS NOT NULL),
sl AS (SELECT s.run_id, s.loan_id, s.model, s.score, la.label FROM s JOIN la USING (loan_id) WHERE s.score IS NOT NULL),
cm AS (SELECT run_id,
         count(*) FILTER (WHERE score > 0.5 AND label = 1)::BIGINT AS tp,
         count(*) FILTER (WHERE score > 0.5 AND label <> 1)::BIGINT AS fp,
         count(*) FILTER (WHERE NOT score > 0.5 AND label <> 1)::BIGINT AS tn,
         count(*) FILTER (WHERE NOT score > 0.5 AND label = 1)::BIGINT AS fn
       FROM sl GROUP BY run_id)
SELECT run_id, (CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END) AS sensitivity, (CASE WHEN (tn + fp) <> 0 THEN (tn)::DOUBLE / (tn + fp) END) AS specificity, (CASE WHEN (tp + fp) <> 0 THEN (tp)::DOUBLE / (tp + fp) END) AS pos_pred_value, (CASE WHEN (tn + fn) <> 0 THEN (tn)::DOUBLE / (tn + fn) END) AS neg_pred_value,
  (CASE WHEN (tp + fp) <> 0 THEN (tp)::DOUBLE / (tp + fp) END) AS precision, (CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END) AS recall, (CASE WHEN ((CASE WHEN (tp + fp) <> 0 THEN (tp)::DOUBLE / (tp + fp) END) + (CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END)) <> 0 THEN (2.0 * (CASE WHEN (tp + fp) <> 0 THEN (tp)::DOUBLE / (tp + fp) END) * (CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END))::DOUBLE / ((CASE WHEN (tp + fp) <> 0 THEN (tp)::DOUBLE / (tp + fp) END) + (CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END)) END) AS f1,
  (CASE WHEN (tp + fp + tn + fn) <> 0 THEN (tp + fn)::DOUBLE / (tp + fp + tn + fn) END) AS prevalence, (CASE WHEN (tp + fp + tn + fn) <> 0 THEN (tp)::DOUBLE / (tp + fp + tn + fn) END) AS detection_rate,
  (CASE WHEN (tp + fp + tn + fn) <> 0 THEN (tp + fp)::DOUBLE / (tp + fp + tn + fn) END) AS detection_prevalence, ((CASE WHEN (tp + fn) <> 0 THEN (tp)::DOUBLE / (tp + fn) END) + (CASE WHEN (tn + fp) <> 0 THEN (tn)::DOUBLE / (tn + fp) END)) / 2.0 AS balanced_accuracy FROM cm
