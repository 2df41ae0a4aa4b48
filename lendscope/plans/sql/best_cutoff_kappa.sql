-- Kappa per candidate cutoff, best flagged per run.
WITH r AS (SELECT DISTINCT * FROM score_runs),
s AS (SELECT run_id, loan_id, model, score, scored_at FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, loan_id ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn FROM r)
      WHERE rn = 1),
la AS (SELECT DISTINCT loan_id, label FROM loan_applications WHERE label IS NOT NULL),
sl AS (SELECT s.run_id, s.loan_id, s.model, s.score, la.label FROM s JOIN la USING (loan_id) WHERE s.score IS NOT NULL),
ps AS (SELECT run_id, score AS cutoff, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
       FROM sl GROUP BY run_id, score),
th AS (SELECT run_id, cutoff, pos, neg,
         sum(pos) OVER (PARTITION BY run_id ORDER BY cutoff DESC) AS tp,
         sum(neg) OVER (PARTITION BY run_id ORDER BY cutoff DESC) AS fp,
         sum(pos) OVER (PARTITION BY run_id) AS P,
         sum(neg) OVER (PARTITION BY run_id) AS N
       FROM ps),
cu AS (SELECT run_id, cutoff, (CASE WHEN (P) <> 0 THEN (tp)::DOUBLE / (P) END) AS sensitivity, (CASE WHEN (N) <> 0 THEN (N - fp)::DOUBLE / (N) END) AS specificity,
         (CASE WHEN (P) <> 0 THEN (tp)::DOUBLE / (P) END) + (CASE WHEN (N) <> 0 THEN (N - fp)::DOUBLE / (N) END) - 1.0 AS youden, (CASE WHEN (1.0 - (CASE WHEN ((tp + fp + (N - fp) + (P - tp))::DOUBLE * (tp + fp + (N - fp) + (P - tp))::DOUBLE) <> 0 THEN ((tp + fp)::DOUBLE * (tp + (P - tp)) + ((P - tp) + (N - fp))::DOUBLE * (fp + (N - fp)))::DOUBLE / ((tp + fp + (N - fp) + (P - tp))::DOUBLE * (tp + fp + (N - fp) + (P - tp))::DOUBLE) END)) <> 0 THEN ((CASE WHEN ((tp + fp + (N - fp) + (P - tp))::DOUBLE) <> 0 THEN (tp + (N - fp))::DOUBLE / ((tp + fp + (N - fp) + (P - tp))::DOUBLE) END) - (CASE WHEN ((tp + fp + (N - fp) + (P - tp))::DOUBLE * (tp + fp + (N - fp) + (P - tp))::DOUBLE) <> 0 THEN ((tp + fp)::DOUBLE * (tp + (P - tp)) + ((P - tp) + (N - fp))::DOUBLE * (fp + (N - fp)))::DOUBLE / ((tp + fp + (N - fp) + (P - tp))::DOUBLE * (tp + fp + (N - fp) + (P - tp))::DOUBLE) END))::DOUBLE / (1.0 - (CASE WHEN ((tp + fp + (N - fp) + (P - tp))::DOUBLE * (tp + fp + (N - fp) + (P - tp))::DOUBLE) <> 0 THEN ((tp + fp)::DOUBLE * (tp + (P - tp)) + ((P - tp) + (N - fp))::DOUBLE * (fp + (N - fp)))::DOUBLE / ((tp + fp + (N - fp) + (P - tp))::DOUBLE * (tp + fp + (N - fp) + (P - tp))::DOUBLE) END)) END) AS kappa FROM th),
b AS (SELECT run_id, cutoff AS best_cut FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY kappa DESC, cutoff ASC) AS rn FROM cu WHERE kappa IS NOT NULL) WHERE rn = 1)
SELECT cu.run_id, cu.cutoff, cu.kappa, coalesce(cu.cutoff = b.best_cut, false) AS best FROM cu LEFT JOIN b USING (run_id)
