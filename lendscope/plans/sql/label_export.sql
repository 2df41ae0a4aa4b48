-- One run's 0/1 decisions at 0.5.
WITH r AS (SELECT DISTINCT * FROM score_runs),
s AS (SELECT run_id, loan_id, model, score, scored_at FROM (
        SELECT *, row_number() OVER (PARTITION BY run_id, loan_id ORDER BY scored_at DESC, score DESC NULLS LAST) AS rn FROM r)
      WHERE rn = 1)
SELECT loan_id AS UniqueID, CAST(score > 0.5 AS INTEGER) AS loan_default FROM s WHERE run_id = 1
