-- Decisions per run, loan and cutoff.
WITH r AS (SELECT DISTINCT * FROM score_runs),
s AS (SELECT run_id, loan_id, model, score, scored_at FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, loan_id ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn FROM r)
      WHERE rn = 1),
c AS (SELECT unnest([0.15, 0.2, 0.26, 0.3288902, 0.35, 0.5]::DOUBLE[]) AS cutoff)
SELECT run_id, loan_id, cutoff, CAST(score > cutoff AS INTEGER) AS decision FROM s, c
