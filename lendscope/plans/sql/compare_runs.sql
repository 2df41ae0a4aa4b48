-- Runs compared on the loans every run scored.
WITH r AS (SELECT DISTINCT * FROM score_runs),
s AS (SELECT run_id, loan_id, model, score, scored_at FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, loan_id ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn FROM r)
      WHERE rn = 1),
la AS (SELECT DISTINCT loan_id, label FROM loan_applications WHERE label IS NOT NULL),
sl AS (SELECT s.run_id, s.loan_id, s.model, s.score, la.label FROM s JOIN la USING (loan_id) WHERE s.score IS NOT NULL),
nr AS (SELECT count(DISTINCT run_id) AS k FROM score_runs),
cl AS (SELECT loan_id FROM sl GROUP BY loan_id HAVING count(*) = (SELECT k FROM nr)),
kept AS (SELECT sl.* FROM sl JOIN cl USING (loan_id)),
ps AS (SELECT run_id, score AS cutoff, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg FROM kept GROUP BY run_id, score),
th AS (SELECT run_id, cutoff, pos, neg, sum(pos) OVER (PARTITION BY run_id ORDER BY cutoff DESC) AS tp,
         sum(pos) OVER (PARTITION BY run_id) AS P, sum(neg) OVER (PARTITION BY run_id) AS N FROM ps),
au AS (SELECT run_id, (CASE WHEN (max(P)::DOUBLE * max(N)) <> 0 THEN (sum(neg::DOUBLE * ((tp - pos)::DOUBLE + pos / 2.0)))::DOUBLE / (max(P)::DOUBLE * max(N)) END) AS auc FROM th GROUP BY run_id),
o AS (SELECT run_id, any_value(model) AS model, count(*)::BIGINT AS loans, avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15)) + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS logloss,
        avg(CASE WHEN score > 0.5 THEN 1.0 ELSE 0.0 END) AS positive_share FROM kept GROUP BY run_id)
SELECT o.run_id, model, loans, auc, logloss, positive_share, CAST(rank() OVER (ORDER BY auc DESC NULLS LAST) AS INTEGER) AS rank
FROM o JOIN au USING (run_id)
