-- Completed months of age at disbursal and at 2019-04-22.
WITH la AS (SELECT DISTINCT * FROM loan_applications),
p AS (
  SELECT loan_id,
    CASE WHEN regexp_full_match(date_of_birth, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(date_of_birth, '%d-%m-%y')::DATE END AS b0,
    CASE WHEN regexp_full_match(disbursal_date, '[0-9]{2}-[0-9]{2}-[0-9]{2}')
         THEN try_strptime(disbursal_date, '%d-%m-%y')::DATE END AS d
  FROM la),
q AS (SELECT loan_id, d,
        CASE WHEN b0 > DATE '2019-04-22' THEN (b0 - INTERVAL 100 YEAR)::DATE ELSE b0 END AS b
      FROM p),
n AS (SELECT loan_id, b, d,
        (year(d) - year(b)) * 12 + month(d) - month(b) AS n1,
        (2019 - year(b)) * 12 + 4 - month(b) AS n2
      FROM q)
SELECT loan_id,
  CAST(CASE WHEN (b + to_months(n1))::DATE > d THEN n1 - 1 ELSE n1 END AS INTEGER) AS age_months,
  CAST(CASE WHEN (b + to_months(n2))::DATE > DATE '2019-04-22' THEN n2 - 1 ELSE n2 END AS INTEGER) AS age_now_months
FROM n
