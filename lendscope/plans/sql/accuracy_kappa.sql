-- Accuracy, kappa and no-information rate per run.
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
SELECT run_id, (tp + fp + tn + fn)::BIGINT AS n, (CASE WHEN (tp + fp + tn + fn) <> 0 THEN (tp + tn)::DOUBLE / (tp + fp + tn + fn) END) AS accuracy, (CASE WHEN (1.0 - (CASE WHEN ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)::DOUBLE) <> 0 THEN ((tp + fp)::DOUBLE * (tp + fn) + (fn + tn)::DOUBLE * (fp + tn))::DOUBLE / ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)::DOUBLE) END)) <> 0 THEN ((CASE WHEN ((tp + fp + tn + fn)::DOUBLE) <> 0 THEN (tp + tn)::DOUBLE / ((tp + fp + tn + fn)::DOUBLE) END) - (CASE WHEN ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)::DOUBLE) <> 0 THEN ((tp + fp)::DOUBLE * (tp + fn) + (fn + tn)::DOUBLE * (fp + tn))::DOUBLE / ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)::DOUBLE) END))::DOUBLE / (1.0 - (CASE WHEN ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)::DOUBLE) <> 0 THEN ((tp + fp)::DOUBLE * (tp + fn) + (fn + tn)::DOUBLE * (fp + tn))::DOUBLE / ((tp + fp + tn + fn)::DOUBLE * (tp + fp + tn + fn)::DOUBLE) END)) END) AS kappa, (CASE WHEN (tp + fp + tn + fn) <> 0 THEN (greatest(tp + fn, fp + tn))::DOUBLE / (tp + fp + tn + fn) END) AS no_information_rate FROM cm
