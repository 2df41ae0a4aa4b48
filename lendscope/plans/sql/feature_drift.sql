-- Missing, unseen and shifted values of every input column, labelled loans against loans to score.
WITH loans AS (
  SELECT 1 AS is_base, * EXCLUDE (label) FROM (SELECT DISTINCT ON (loan_id) * FROM loan_applications)
  UNION ALL BY NAME SELECT 0 AS is_base, * FROM (SELECT DISTINCT ON (loan_id) * FROM loan_scoring)),
sizes AS (SELECT sum(is_base) AS nb, sum(1 - is_base) AS nn FROM loans),
numbers AS (
  FROM (SELECT is_base, CAST(COLUMNS(* EXCLUDE (is_base, loan_id, date_of_birth, disbursal_date, employment_type,
    bureau_description, average_account_age, credit_history_length)) AS DOUBLE) FROM loans)
  UNPIVOT INCLUDE NULLS (number FOR column_name IN (* EXCLUDE (is_base)))),
texts AS (
  FROM (SELECT is_base, date_of_birth, disbursal_date, employment_type, bureau_description, average_account_age, credit_history_length FROM loans)
  UNPIVOT INCLUDE NULLS (txt FOR column_name IN (* EXCLUDE (is_base)))),
cells AS (SELECT column_name, is_base, number, NULL AS txt FROM numbers UNION ALL SELECT column_name, is_base, NULL, txt FROM texts),
vals AS (SELECT column_name, number, txt, sum(is_base) AS b, sum(1 - is_base) AS n FROM cells GROUP BY ALL),
shares AS (
  SELECT column_name, sum(b) FILTER (number IS NULL AND txt IS NULL) AS b0, sum(n) FILTER (number IS NULL AND txt IS NULL) AS n0,
    sum(n) FILTER (b = 0 AND (number IS NOT NULL OR txt IS NOT NULL)) AS u FROM vals GROUP BY 1),
placed AS (
  SELECT column_name, b, n, CASE WHEN number IS NULL THEN coalesce('=' || txt, 'none') ELSE CAST(least(10, 1 + coalesce(
    (10 * (sum(b) OVER (PARTITION BY column_name, number IS NULL ORDER BY number) - b)) // nullif(sum(b) OVER (PARTITION BY column_name, number IS NULL), 0), 0)) AS VARCHAR) END AS bin
  FROM vals WHERE column_name IN ('employment_type', 'bureau_description') OR (txt IS NULL AND column_name NOT LIKE '%\_id' ESCAPE '\'
    AND column_name NOT IN ('date_of_birth', 'disbursal_date', 'average_account_age', 'credit_history_length'))),
bins AS (
  SELECT column_name, greatest(sum(b) / any_value(nb), 0.0001) AS p, greatest(sum(n) / any_value(nn), 0.0001) AS q FROM placed, sizes GROUP BY column_name, bin),
psi AS (SELECT column_name, sum((q - p) * ln(q / p)) AS psi FROM bins GROUP BY 1)
SELECT column_name, coalesce(b0, 0) / nb AS base_null_share, coalesce(n0, 0) / nn AS new_null_share, coalesce(u, 0) / nn AS unseen_share, psi
FROM shares LEFT JOIN psi USING (column_name), sizes
