-- ROC area per run, ties half.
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
       FROM ps)
SELECT run_id, (CASE WHEN (max(P)::DOUBLE * max(N)) <> 0 THEN (sum(neg::DOUBLE * ((tp - pos)::DOUBLE + pos / 2.0)))::DOUBLE / (max(P)::DOUBLE * max(N)) END) AS auc, max(P)::BIGINT AS positives, max(N)::BIGINT AS negatives
FROM th GROUP BY run_id
