-- Credit history '1yrs 11mon' as 1.92 years.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
r AS (SELECT loan_id, regexp_extract_all(credit_history_length, '[0-9]+') AS h FROM la)
SELECT loan_id,
  CASE WHEN len(h) >= 2 THEN round_even(TRY_CAST(h[1] AS INTEGER) + TRY_CAST(h[2] AS INTEGER) / 12.0, 2)::DOUBLE END AS history_years
FROM r
