-- Ages and tenures rounded half-even to years, the two gaps and the negative-gap flag.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
p AS (
  SELECT loan_id,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END AS b0,
    regexp_extract_all(average_account_age, '[0-9]+') AS a,
    regexp_extract_all(credit_history_length, '[0-9]+') AS h
  FROM la),
q AS (SELECT loan_id, a, h, CASE WHEN b0 > DATE '2019-04-22' THEN (b0 - INTERVAL 100 YEAR)::DATE ELSE b0 END AS b FROM p),
n AS (SELECT loan_id, b, a, h, (2019 - year(b)) * 12 + 4 - month(b) AS n2 FROM q),
m AS (SELECT loan_id,
        CASE WHEN (b + to_months(n2))::DATE > DATE '2019-04-22' THEN n2 - 1 ELSE n2 END AS age_now_months,
        CASE WHEN len(a) >= 2 THEN TRY_CAST(a[1] AS INTEGER) * 12 + TRY_CAST(a[2] AS INTEGER) END AS account_age_months,
        CASE WHEN len(h) >= 2 THEN TRY_CAST(h[1] AS INTEGER) * 12 + TRY_CAST(h[2] AS INTEGER) END AS history_months
      FROM n),
y AS (SELECT loan_id,
        CAST(round_even(age_now_months / 12.0, 0) AS INTEGER) AS age_now_years,
        CAST(round_even(account_age_months / 12.0, 0) AS INTEGER) AS account_age_years,
        CAST(round_even(history_months / 12.0, 0) AS INTEGER) AS history_years
      FROM m)
SELECT loan_id, age_now_years, account_age_years, history_years,
  age_now_years - history_years AS age_gap,
  account_age_years - history_years AS account_gap,
  CAST(CASE WHEN account_age_years - history_years < 0 THEN 1
            WHEN account_age_years - history_years IS NOT NULL THEN 0 END AS INTEGER) AS negative_gap_flag
FROM y
