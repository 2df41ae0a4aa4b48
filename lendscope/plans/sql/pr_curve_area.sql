-- Precision-recall area per run, Davis-Goadrich interpolation.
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
g AS (SELECT run_id, P, tp::DOUBLE AS tp_b, fp::DOUBLE AS fp_b, (tp - pos)::DOUBLE AS tp_a, (fp - neg)::DOUBLE AS fp_a FROM th),
h AS (SELECT *, tp_b - tp_a AS dtp, CASE WHEN tp_b - tp_a <> 0 THEN (fp_b - fp_a) / (tp_b - tp_a) END AS sl FROM g),
k AS (SELECT *, 1.0 + sl AS a, fp_a - sl * tp_a AS b FROM h)
SELECT run_id, CASE WHEN max(P) > 0 THEN sum(CASE WHEN dtp <= 0 THEN 0.0 WHEN abs(b) = 0 THEN dtp / a
    ELSE dtp / a - (b / (a * a)) * (ln(a * tp_b + b) - ln(a * tp_a + b)) END) / max(P) END AS pr_auc
FROM k GROUP BY run_id
