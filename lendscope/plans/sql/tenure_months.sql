-- Tenure text '1yrs 11mon' as whole months.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
r AS (SELECT loan_id, regexp_extract_all(average_account_age, '[0-9]+') AS a,
             regexp_extract_all(credit_history_length, '[0-9]+') AS h FROM la)
SELECT loan_id,
  CAST(CASE WHEN len(a) >= 2 THEN TRY_CAST(a[1] AS INTEGER) * 12 + TRY_CAST(a[2] AS INTEGER) END AS INTEGER) AS account_age_months,
  CAST(CASE WHEN len(h) >= 2 THEN TRY_CAST(h[1] AS INTEGER) * 12 + TRY_CAST(h[2] AS INTEGER) END AS INTEGER) AS history_months
FROM r
