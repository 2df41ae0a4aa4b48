-- Winning row per run and loan over the whole score table.
WITH r AS (SELECT DISTINCT * FROM score_runs)
SELECT run_id, loan_id, model, score, scored_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id, loan_id ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn FROM r)
WHERE rn = 1
