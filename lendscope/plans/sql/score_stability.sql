-- Population stability index per run: scores of loans to score against those of labelled loans.
WITH b AS (SELECT run_id, loan_id, score FROM (
  SELECT run_id, loan_id, CASE WHEN NOT isnan(score) THEN score END AS score,
         row_number() OVER (PARTITION BY run_id, loan_id
                            ORDER BY scored_at DESC, CASE WHEN NOT isnan(score) THEN score END DESC NULLS LAST) AS rn
  FROM score_runs) WHERE rn = 1),
e AS (SELECT run_id, loan_id, score FROM (
  SELECT run_id, loan_id, CASE WHEN NOT isnan(score) THEN score END AS score,
         row_number() OVER (PARTITION BY run_id, loan_id
                            ORDER BY scored_at DESC, CASE WHEN NOT isnan(score) THEN score END DESC NULLS LAST) AS rn
  FROM export_scores) WHERE rn = 1),
runs AS (SELECT run_id, count(score) FILTER (WHERE base) AS base_loans, count(score) FILTER (WHERE NOT base) AS new_loans
         FROM (SELECT run_id, score, true AS base FROM b UNION ALL SELECT run_id, score, false FROM e) GROUP BY run_id),
x AS (SELECT run_id, score, true AS base FROM b WHERE score IS NOT NULL
      UNION ALL SELECT run_id, score, false FROM e WHERE score IS NOT NULL),
r AS (SELECT run_id, score, base, count(*) FILTER (WHERE base) OVER (
        PARTITION BY run_id ORDER BY score RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
        - count(*) FILTER (WHERE base) OVER (PARTITION BY run_id, score) AS lower_scores FROM x),
bins AS (SELECT run_id, least(10, 1 + (10 * lower_scores) // base_loans) AS bin,
           greatest(count(*) FILTER (WHERE base) / any_value(base_loans), 0.0001) AS p,
           greatest(count(*) FILTER (WHERE NOT base) / any_value(new_loans), 0.0001) AS q
         FROM r JOIN runs USING (run_id) WHERE base_loans > 0 AND new_loans > 0 GROUP BY 1, 2),
i AS (SELECT run_id, sum((q - p) * ln(q / p)) AS psi FROM bins GROUP BY run_id)
SELECT run_id, base_loans, new_loans, psi, psi >= 0.25 AS drifted FROM runs LEFT JOIN i USING (run_id)
